"""Reports that each apply one operator to a full table in a data directory, using production settings.

They return counts and digests instead of texts and ids, which makes runs easy to audit and compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.llm.chat import format_windows, extract_targets, parse_turns
from pricecrate.llm.columns import null_to_empty
from pricecrate.llm.decontamination import find_contamination
from pricecrate.llm.licence_templates import BASE_PHRASES, TEMPLATES
from pricecrate.llm.licences import scan_licences
from pricecrate.llm.line_dedup import drop_repeated_lines
from pricecrate.llm.manifest import Manifest
from pricecrate.llm.near_duplicates import near_duplicate_groups
from pricecrate.llm.packing import tokenize_and_split, assign_to_sequences
from pricecrate.llm.periodic_runs import find_periodic_runs
from pricecrate.llm.quality import evaluate_quality
from pricecrate.llm.shingles import SimilarityConfig
from pricecrate.llm.token_counts import count_tokens, resolve_tokenizer_path
from pricecrate.llm.top_k import build_index, quantise_vector, search_index
from pricecrate.llm.toxicity import score_toxicity, train_toxicity_model
from pricecrate.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from pricecrate.operators.joins import broadcast_if_small, lookup
from pricecrate.session import staged
from pricecrate.sources.inputs import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
TOKEN_ID_BYTES = 4
MIN_FILL = 0.99
TOKEN_LIMIT = 2048
TOXICITY_THRESHOLD = 0.3
VECTOR_SCALE = 256
MANIFEST_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read one Parquet table from a data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 80% similarity threshold on four-word shingles."""
    return near_duplicate_groups(
        read_corpus(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL filter verdict for each page."""
    verdicts_df = filter_urls(read_corpus(spark, data_dir, "pages"), URL_RULES)
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in 4,096-token sequences, with a checksum instead of its token ids.

    Pieces are assigned without their token ids. Only documents that were split to fill a sequence are re-tokenized.
    """
    texts_df = documents.select("doc_id", "text")
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    original_piece = F.struct(
        "doc_id", "start", "length", F.crc32("ids").alias("checksum")
    ).alias("whole")
    assigned_df = staged(
        assign_to_sequences(
            tokenize_and_split(texts_df, tokenizer_path, EOS_TOKEN_ID)
            .select("*", original_piece)
            .drop("ids"),
            min_fill=MIN_FILL,
        )
    )

    is_split = F.col("length") < F.col("whole.length")
    split_texts_df = lookup(
        texts_df,
        broadcast_if_small(assigned_df.filter(is_split).select("doc_id")),
        ["doc_id"],
        "left_semi",
    )
    token_ids_df = (
        tokenize_and_split(split_texts_df, tokenizer_path, EOS_TOKEN_ID)
        .select(original_piece, "ids")
        .dropDuplicates(["whole"])
    )
    piece_token_ids = F.substring(
        "ids",
        (F.col("start") - F.col("whole.start")) * TOKEN_ID_BYTES + 1,
        F.col("length") * TOKEN_ID_BYTES,
    )
    return (
        lookup(assigned_df.filter(is_split), token_ids_df, ["whole"])
        .withColumn("ids_crc32", F.crc32(piece_token_ids))
        .drop("ids")
        .unionByName(
            assigned_df.filter(~is_split).withColumn(
                "ids_crc32", F.col("whole.checksum")
            )
        )
        .select(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
            "loss_tokens",
        )
    )


def packing_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``build_packing_plan`` on all documents."""
    return build_packing_plan(read_corpus(spark, data_dir), tokenizer_dir)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its rejection reason, if any."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = evaluate_quality(read_corpus(spark, data_dir))
    return quality_df.select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        "compression_ratio",
        "rejection"
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and the loss target text parsed back from the windows.

    SHA-256 can't be computed from partial aggregates, so unlike formatting, this collects each digest's input in one row.
    """
    new_turns = F.filter(
        parse_turns(F.col("text")), lambda _, index: index >= F.col("n_repeated")
    )
    lines = F.transform(
        new_turns, lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    texts_by_kind = F.posexplode(
        F.array(lines, extract_targets(F.col("text"), F.col("loss_spans")))
    ).alias("kind", "texts")
    sorted_windows = F.sort_array(
        F.collect_list(F.struct("first_turn", F.array_join("texts", "").alias("read")))
    )
    digests_df = (
        format_windows(turns)
        .select("conv_id", "first_turn", F.length("text").alias("chars"), texts_by_kind)
        .groupBy("conv_id", "kind")
        .agg(
            F.array_join(sorted_windows.read, "").alias("read"),
            F.sum(F.size("texts")).alias("count"),
            F.sum("chars"),
        )
        .select(
            "conv_id",
            "kind",
            "count",
            F.sha2("read", 256),
            F.length("read").cast("bigint"),
            "sum(chars)",
        )
        .toDF("conv_id", "kind", "count", "digest", "length", "chars")
    )

    def pivot_value(kind: int, column: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col(column)))

    return digests_df.groupBy("conv_id").agg(
        pivot_value(0, "count").alias("n_turns"),
        pivot_value(0, "digest").alias("turns_sha256"),
        pivot_value(1, "length").alias("loss_chars"),
        pivot_value(1, "digest").alias("loss_sha256"),
        pivot_value(0, "chars").alias("formatted_chars"),
    )


def token_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    return count_tokens(
        read_corpus(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
    ).select(
        "doc_id",
        F.octet_length(null_to_empty("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and the positions of its base phrase matches."""
    base_findings = F.filter(
        "findings",
        lambda finding: finding.template.isin(*map(TEMPLATES.index, BASE_PHRASES)),
    )
    return scan_licences(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_findings).cast("bigint").alias("n_base"),
        F.array_min(base_findings.first_word).alias("first_word"),
        F.array_max(base_findings.first_word).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_findings.label)), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training to measure model accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels outside the holdout set."""
    documents = read_corpus(spark, data_dir)
    model = train_toxicity_model(
        documents, read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    scored_df = score_toxicity(documents, model)
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_flagged",
    )


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate lines dropped from each document and a digest of the remaining text."""
    deduplicated_df = drop_repeated_lines(read_corpus(spark, data_dir))
    return deduplicated_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    return find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def neighbour_report(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top ``k`` neighbours by inner product for each embedding whose id is a multiple of ``query_every``."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vector = quantise_vector("embedding", VECTOR_SCALE)
    queries = embeddings.filter(F.col("vec_id") % query_every == 0)
    return search_index(staged(build_index(embeddings, vector)), queries, vector, k)


def compute_periodic_run_digests(documents: DataFrame) -> DataFrame:
    """Return each document's longest periodic run, with digests of all its runs and of the remaining words."""
    runs_with_sort_key = F.transform(
        "runs", lambda run: F.struct((-run.length).alias("order"), run.alias("run"))
    )
    lines = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    normalized_text = F.trim(
        F.regexp_replace(null_to_empty("collapsed"), r"\s{2,}|[\t-\r]", " ")
    )
    runs_df = find_periodic_runs(documents).withColumn(
        "longest", F.array_min(runs_with_sort_key).run
    )
    return runs_df.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "longest.*",
        F.call_function(
            "div", 1000 * F.col("longest.length"), F.col("longest.period")
        ).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(normalized_text, 256).alias("collapsed_sha256"),
        "n_words",
        "n_dropped",
    )


def periodic_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``compute_periodic_run_digests`` on all documents."""
    return compute_periodic_run_digests(read_corpus(spark, data_dir))


def compute_proof_digests(documents: DataFrame, copy_df: DataFrame) -> DataFrame:
    """Verify each row of ``copy_df`` against the manifest of ``documents``, replacing its proof with a digest."""
    verified_df = Manifest.build(documents, MANIFEST_COLUMNS).verify(copy_df)
    siblings = F.array_join(
        F.transform("proof", lambda step: F.concat(step.left, step.right)), ""
    )
    return verified_df.withColumn("proof", F.sha2(siblings, 256)).withColumnRenamed(
        "proof", "proof_sha256"
    )
