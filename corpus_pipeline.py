"""Five-stage pipeline that cleans raw documents and assigns them to positions in training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder. All but the last preserve the input
columns and keep ``n_chars`` up to date. Every stage accepts an empty table, and texts are never truncated. The last
stage returns checksums instead of token ids; ``training_sequences`` writes the ids.

From the command line: ``python corpus_pipeline.py prepare_corpus --help``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate import cli
from pricecrate.llm.decontamination import find_contamination
from pricecrate.llm.line_dedup import drop_repeated_lines
from pricecrate.llm.near_duplicates import drop_near_duplicates
from pricecrate.llm.quality import fails_base_rules, evaluate_quality
from pricecrate.llm.queries import build_packing_plan, read_corpus
from pricecrate.operators.columns import compute_once, union_all
from pricecrate.session import resolve_output_folder, staged
from pricecrate.sources.table import Table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Duplicate rows get the same result.
    """
    return _restore_column_names(
        evaluate_quality(_alias_passthrough_columns(docs)).filter("kept"), docs
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in an earlier document, then drop documents left too short or repetitive.

    Documents with no lines removed are always kept, even if null or empty. Rows with the same id are not
    deduplicated against each other.
    """
    should_keep = (F.col("n_dropped") == 0) | ~fails_base_rules(F.col("text"))
    flagged = compute_once(
        drop_repeated_lines(_alias_passthrough_columns(docs)), {"stays": should_keep}
    )
    deduplicated = _restore_column_names(flagged.filter("stays"), docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the first of the documents that share 80% of their five-word shingles.

    A text without words never matches another. Only one row is kept per id, even if the texts differ.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark by 5% or more, and return the rest unchanged.

    Null and empty texts count as uncontaminated, and duplicate rows get the same result.
    """
    flagged = find_contamination(
        _alias_passthrough_columns(docs), read_corpus(spark, sf_dir, "benchmark")
    )
    return _restore_column_names(flagged.filter(~F.col("contaminated")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of 4,096 tokens, returning one row per document segment.

    A null or empty text contributes only its end-of-document token. Duplicate rows are packed separately.
    """
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data folder, materializing each result as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def prepare_corpus(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_stage: str = "quality_rules",
) -> DataFrame:
    """Run the stages, save each result as a table named after its stage, and return the row counts.

    Set ``first_stage`` to resume after an interruption or to rerun after the benchmark has grown. That stage reads
    the previous stage's table from the same output folder. Stored tables reject a column named ``batch``.
    """
    stage_names = [name for name, _ in STAGES]
    output_folder = resolve_output_folder(spark, out_dir)
    if first_stage not in stage_names:
        raise ValueError(
            f"there is no stage {first_stage!r}; choose one of {', '.join(stage_names)}"
        )
    docs, counts = read_corpus(spark, data_dir), []
    for step, (name, stage) in enumerate(STAGES):
        table = Table(spark, f"{output_folder}/{name}")
        if step >= stage_names.index(first_stage):
            table.overwrite(stage(spark, docs, data_dir))
        docs = table.read()
        counts.append(
            docs.agg(
                F.lit(step).alias("step"),
                F.lit(name).alias("stage"),
                F.count("*").alias("n_rows"),
            )
        )
    return union_all(counts).orderBy("step")


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename all columns except ``doc_id`` and ``text`` by position, so operator outputs cannot overwrite them."""
    return docs.toDF(
        *(
            name if name in ("doc_id", "text") else f"_{index}"
            for index, name in enumerate(docs.columns)
        )
    )


def _restore_column_names(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.select(*_alias_passthrough_columns(docs).columns).toDF(*docs.columns)


if __name__ == "__main__":
    cli.main(
        parser=cli.build_parser(
            [prepare_corpus],
            "corpus_pipeline.py",
            "Clean a corpus and plan its packing.",
        )
    )
