"""Joins that tolerate heavily skewed keys."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecrate.functions.times import exceeds_duration, time_slot
from pricecrate.operators.ordered import with_running_aggregate

# One million numeric values make a broadcast table of about 20 MB.
MAX_BROADCAST_VALUES = 1_000_000
BLOOM_WORDS = 2**19


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``table`` on ``keys`` using null-safe equality.

    Adaptive query execution broadcasts ``table`` if it is small, and otherwise splits the skewed
    partitions of ``rows``. Skew handling requires both sides to come directly from a shuffle, which is
    not the case for a plain join to an aggregate on the same keys; null-safe keys force that shuffle.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(
    stored_df: DataFrame, max_values: int = MAX_BROADCAST_VALUES
) -> DataFrame:
    """Add a broadcast hint to a materialized numeric table of at most ``max_values`` values. Triggers a count."""
    return (
        F.broadcast(stored_df)
        if stored_df.count() * len(stored_df.columns) <= max_values
        else stored_df
    )


def split_by_bloom_filter(
    rows: DataFrame, hash_col: Column, hashes: DataFrame, words: int = BLOOM_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into probable matches and definite non-matches, without shuffling them.

    The 64-bit ``hash_col`` is tested against a Bloom filter built from the single-column ``hashes``. Each hash sets a
    few bits in one of at most ``words`` 64-bit words, so the broadcast size is bounded for any number of hashes.
    At eight hashes per word, the false positive rate is about 1 in 30.
    """
    word, mask = _bloom_word_and_mask(F.col("draw"), words)
    bloom = F.broadcast(
        hashes.toDF("draw")
        .groupBy(word.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    word, mask = _bloom_word_and_mask(hash_col, words)
    might_contain = (word == bloom["_word"]) & (bloom["_bits"].bitwiseAND(mask) == mask)
    return rows.join(bloom, might_contain, "left_semi"), rows.join(
        bloom, might_contain, "left_anti"
    )


def _bloom_word_and_mask(hash_col: Column, words: int) -> tuple[Column, Column]:
    bit_positions = (
        F.shiftright(hash_col, shift).bitwiseAND(63).cast("int")
        for shift in range(34, 64, 6)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    return F.pmod(hash_col, F.lit(words)), reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )


def bloom_filter_by_runs(
    captures: DataFrame, runs: DataFrame, words: int = BLOOM_WORDS
) -> DataFrame:
    """Keep the captures whose ``run_id`` is in ``runs``, plus a few false positives, without shuffling them.

    Use this as a prefilter before parsing, then apply an exact join to the narrow results. The id range is pushed
    down to the scan, and the ids are checked with ``split_by_bloom_filter``. With the default size, the false
    positive rate is about 1 in 30 at four million runs.
    """
    run_hash = F.xxhash64(F.col("run_id").cast("bigint"))
    min_run_id, max_run_id = runs.agg(F.min("run_id"), F.max("run_id")).first()
    in_range = captures.filter(
        F.col("run_id").between(F.lit(min_run_id), F.lit(max_run_id))
    )
    probable_matches, _ = split_by_bloom_filter(
        in_range, run_hash, runs.select(run_hash), words
    )
    return probable_matches


def semi_join_runs(
    rows: DataFrame, runs: DataFrame, words: int = BLOOM_WORDS
) -> DataFrame:
    """Keep exactly the narrow rows whose ``run_id`` is in ``runs``, prefiltering with ``bloom_filter_by_runs``."""
    return lookup(
        bloom_filter_by_runs(rows, runs, words),
        runs.select("run_id").distinct(),
        ["run_id"],
        "left_semi",
    )


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    within: timedelta | None,
    block: timedelta,
) -> DataFrame:
    """Join each row to the latest event with the same key at or before its ``time_col``, at most ``within`` earlier.

    If ``within`` is None, the lookback is unbounded. ``events`` must be unique per key and time. The new struct column
    ``latest`` holds the event's time and other columns, or null if there is no match. The distinct times of both
    sides are merged in one ordered pass, in time slots of length ``block``, so no row is joined to more than one event.
    """
    value_cols = [name for name in events.columns if name not in (*keys, time_col)]
    timeline = events.select(
        *keys, time_col, F.struct(time_col, *value_cols).alias("_event")
    ).unionByName(rows.select(*keys, time_col).distinct(), allowMissingColumns=True)
    is_probe = F.col("_event").isNull()
    merged = with_running_aggregate(
        timeline,
        keys,
        time_slot(F.col(time_col), block),
        [time_col, is_probe],
        F.max,
        F.col("_event"),
        "latest",
    )
    is_recent = within is None or ~exceeds_duration(
        within, F.col("latest")[time_col], F.col(time_col)
    )
    matches = merged.filter(is_probe & is_recent).drop("_event")
    return lookup(rows, matches, [*keys, time_col], "left")
