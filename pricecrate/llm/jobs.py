"""Command-line jobs for reporting on, producing and verifying training data."""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate import cli
from pricecrate.llm import queries
from pricecrate.llm.bin_packing import SequenceLimits
from pricecrate.llm.chat import (
    TokenBudget,
    format_windows,
    windows_to_examples,
    format_turn,
)
from pricecrate.llm.manifest import Manifest
from pricecrate.llm.packing import tokenize_and_split, pack_sequences, example_part
from pricecrate.llm.periodic_runs import find_periodic_runs
from pricecrate.llm.token_counts import count_tokens, resolve_tokenizer_path
from pricecrate.llm.top_k import (
    build_index,
    build_incremental_segments,
    get_indexed_ids,
    quantise_vector,
    search_index,
)
from pricecrate.session import resolve_output_folder, staged
from pricecrate.sources.table import Table


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    end_id: int = queries.EOS_TOKEN_ID,
    tokens: int = SequenceLimits.tokens,
    segments: int | None = None,
    min_fill: float = queries.MIN_FILL,
    table: str | None = None,
) -> DataFrame:
    """Pack all documents into padded sequences of token ids, with segment ids and a loss mask.

    To pack the output of an upstream job, pass its output folder as the data folder and specify its ``table``.
    """
    limits = SequenceLimits(tokens, segments or tokens, tokens)
    tokenizer_path = tokenizer or resolve_tokenizer_path(queries.TOKENIZER_FILE)
    documents_df = (
        Table(spark, f"{data_dir}/{table}").read()
        if table
        else queries.read_corpus(spark, data_dir)
    )
    chunks_df = tokenize_and_split(documents_df, tokenizer_path, end_id, limits)
    return pack_sequences(chunks_df, limits, min_fill=min_fill)


def chat_windows(
    spark: SparkSession,
    data_dir: str,
    tokens: int = TokenBudget.tokens,
    history_turns: int = TokenBudget.history_turns,
    history_tokens: int = TokenBudget.history_tokens,
    tokenizer: str | None = None,
) -> DataFrame:
    """Format all conversations as windows with loss spans, budgeted using the tokenizer's token counts."""
    turns_df = queries.read_corpus(spark, data_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    tokenizer_path = tokenizer or resolve_tokenizer_path(queries.TOKENIZER_FILE)
    counted_df = staged(
        count_tokens(
            turns_df.withColumn("written", format_turn()), tokenizer_path, "written"
        ).drop("written")
    )
    return format_windows(
        counted_df,
        TokenBudget(tokens, history_turns, history_tokens),
        F.col("n_tokens"),
    )


def packed_instructions(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    end_id: int = queries.EOS_TOKEN_ID,
    tokens: int = SequenceLimits.tokens,
    segments: int = 12,
    loss_tokens: int = 2560,
    window_tokens: int = TokenBudget.tokens,
) -> DataFrame:
    """Pack all conversations into padded sequences, subject to limits on tokens, examples and loss tokens.

    Each window from ``chat_windows`` is one example whose targets are its new assistant turns, so every assistant turn
    contributes to the loss exactly once. An example is split only if it exceeds a limit on its own. ``n_tokens``,
    ``n_segments`` and ``n_loss_tokens`` report how much of each limit a sequence uses.
    """
    limits = SequenceLimits(tokens, segments, loss_tokens)
    tokenizer_path = tokenizer or resolve_tokenizer_path(queries.TOKENIZER_FILE)
    examples_df = windows_to_examples(
        chat_windows(spark, data_dir, window_tokens, tokenizer=tokenizer_path)
    )
    parts = F.transform(
        "texts", lambda text, i: example_part(text, bears_loss=i % 2 == 1)
    )
    chunks_df = tokenize_and_split(
        examples_df, tokenizer_path, end_id, limits, parts=parts
    )
    return pack_sequences(chunks_df, limits).withColumns(
        {
            "n_tokens": F.size(F.array_remove("segment_ids", 0)),
            "n_segments": F.size("doc_ids"),
            "n_loss_tokens": F.size(F.array_remove("loss_mask", False)),
        }
    )


def collapse_loops(
    spark: SparkSession, data_dir: str, min_words: int = 12
) -> DataFrame:
    """Return all documents, with each periodic run of at least ``min_words`` words collapsed to its first period."""
    documents_df = queries.read_corpus(spark, data_dir)
    runs_df = find_periodic_runs(
        documents_df.select(F.struct("*").alias("row"), "text"), min_words
    )
    collapsed_row = F.col("row").withField("text", F.col("collapsed"))
    if "n_chars" in documents_df.columns:
        collapsed_row = collapsed_row.withField(
            "n_chars", F.length("collapsed").cast("bigint")
        )
    return runs_df.select(collapsed_row.alias("row")).select("row.*")


def index_embeddings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append embeddings with new ids to the ``vector_index`` table and return its total vector count.

    The job is idempotent and never rewrites existing segments.
    """
    index = Table(spark, f"{resolve_output_folder(spark, out_dir)}/vector_index")
    embeddings_df = queries.read_corpus(spark, data_dir, "embeddings")
    vector = quantise_vector("embedding", queries.VECTOR_SCALE)
    index.append(
        build_incremental_segments(index.read(), embeddings_df, vector)
        if index.exists()
        else build_index(embeddings_df, vector)
    )
    return get_indexed_ids(index.read()).agg(F.count("*").alias("n_vectors"))


def search_embeddings(
    spark: SparkSession, data_dir: str, *, index: str, k: int = 5
) -> DataFrame:
    """Find each embedding's top ``k`` vectors by inner product in a stored ``index``, including same-id matches."""
    embeddings_df = queries.read_corpus(spark, data_dir, "embeddings")
    vector = quantise_vector("embedding", queries.VECTOR_SCALE)
    return search_index(
        Table(spark, index).read(), embeddings_df, vector, k, skip_own=False
    )


def write_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, fanout: int = 2
) -> DataFrame:
    """Write the documents' Merkle manifest to a new ``manifest`` folder and return each language's subroot."""
    manifest = Manifest.build(
        queries.read_corpus(spark, data_dir), queries.MANIFEST_COLUMNS, fanout=fanout
    )
    return _get_stored_subroots(manifest, resolve_output_folder(spark, out_dir))


def update_manifest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    manifest: str,
    withdrawn: str | None = None,
) -> DataFrame:
    """Write the next release's manifest from the previous ``manifest``, without reading unchanged documents.

    The data folder holds only new and changed documents. ``withdrawn`` names a table in that folder listing each
    ``doc_id`` to delete.
    """
    withdrawn_df = (
        queries.read_corpus(spark, data_dir, withdrawn) if withdrawn else None
    )
    updated_manifest = Manifest.read(spark, manifest).updated(
        queries.read_corpus(spark, data_dir), withdrawn_df
    )
    return _get_stored_subroots(updated_manifest, resolve_output_folder(spark, out_dir))


def _get_stored_subroots(manifest: Manifest, folder: str) -> DataFrame:
    manifest.write(f"{folder}/manifest")
    return manifest.top.leaves.select("key", "digest", F.lit(manifest.root())).toDF(
        "lang", "subroot", "root"
    )


def verify_corpus(
    spark: SparkSession, data_dir: str, *, manifest: str, root: str | None = None
) -> DataFrame:
    """List the documents that are changed, unknown, missing or duplicated relative to a stored ``manifest``.

    Pass the published ``root`` unless the manifest folder is trusted: a manifest whose leaves don't hash to that
    root is rejected.
    """
    stored_manifest = Manifest.read(spark, manifest)
    root = stored_manifest.root() if root is None else root.lower()
    if not stored_manifest.leads_to(root):
        raise ValueError(f"the leaves of {manifest} don't lead to the root {root}")
    return stored_manifest.differences(queries.read_corpus(spark, data_dir)).drop(
        "n_rows"
    )


def compare_releases(spark: SparkSession, data_dir: str, *, manifest: str) -> DataFrame:
    """Diff an earlier ``manifest`` against the one in the data folder, without reading any documents."""
    return Manifest.read(spark, manifest).changes_to(
        Manifest.read(spark, f"{data_dir}/manifest")
    )


JOBS = (
    queries.quality_report,
    queries.repeated_line_report,
    queries.near_duplicate_report,
    queries.contamination_report,
    queries.packing_report,
    queries.token_report,
    queries.licence_report,
    queries.toxicity_report,
    queries.url_report,
    queries.neighbour_report,
    queries.periodic_run_report,
    training_sequences,
    chat_windows,
    packed_instructions,
    collapse_loops,
    index_embeddings,
    search_embeddings,
    write_manifest,
    update_manifest,
    verify_corpus,
    compare_releases,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the corpus jobs."""
    return cli.build_parser(
        JOBS, "pricecrate.llm", "Turn a corpus of texts into training data."
    )
