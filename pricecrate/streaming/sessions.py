"""Sessionize capture streams into periods of continuous activity per collection run.

Two streaming queries are chained. The first appends a few columns of each incoming capture to a log, from any feed
and possibly with duplicates. The second reads that log with a single permanent checkpoint, deduplicates captures in
Spark's state store, and merges them into the adjacent stored sessions. Earlier captures are never reprocessed.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricecrate.functions.times import (
    MINUTE,
    exceeds_duration,
    add_duration,
    time_bounds,
    time_slot,
)
from pricecrate.operators.incremental import MAX_BATCHES
from pricecrate.operators.joins import lookup
from pricecrate.plans.pages import is_fetched
from pricecrate.session import resolve_output_folder, staged
from pricecrate.sources.filesystem import Folder, escape_glob
from pricecrate.sources.table import Table
from pricecrate.streaming.feed import Feed, run_streaming_job, create_file_stream_reader

_CAPTURE_LOG_SCHEMA = (
    "run_id bigint, capture_id string, captured_at timestamp, fetched boolean"
)
_SESSION_COLUMNS = ("run_id", "session_start", "session_end", "capture_count", "failed")


def aggregate_partial_sessions(captures: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate captures by run and time bucket of length ``gap``. Captures in one bucket always share a session."""
    partial_sessions = captures.groupBy(
        "run_id", time_slot(F.col("captured_at"), gap)
    ).agg(
        F.min("captured_at").alias("session_start"),
        F.max("captured_at").alias("session_end"),
        F.count("*").alias("capture_count"),
        F.count_if(~F.col("fetched")).alias("failed"),
    )
    return partial_sessions.select(*_SESSION_COLUMNS)


def merge_partial_sessions(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each run's partial sessions that overlap or are at most ``gap`` apart.

    The window processes about one row per ``gap`` interval, regardless of the number of captures in the run.
    """
    run_window = Window.partitionBy("run_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "stalled", exceeds_duration(gap, max_previous_end, F.col("session_start"))
        )
        .withColumn("session", F.count_if("stalled").over(run_window))
        .groupBy("run_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("capture_count").alias("capture_count"),
            F.sum("failed").alias("failed"),
            F.max("changed_in").alias("changed_in"),
        )
        .drop("session")
    )


class SessionTable:
    """Persisted sessions. ``changed_in`` holds the ID of the batch that last updated each session."""

    def __init__(self, spark: SparkSession, path: str, gap: timedelta):
        self._table = Table(spark, path)
        self._gap = gap

    def merge(self, captures: DataFrame, batch_id: int) -> None:
        """Merge a batch of previously unseen captures, writing only the affected sessions.

        Counts are additive, so a batch must not be merged twice. The batch ID is stored in the same write as its
        sessions so that replays can be detected. Batch 0 overwrites the table.
        """
        new_sessions = staged(
            aggregate_partial_sessions(captures, self._gap).withColumn(
                "changed_in", F.lit(batch_id).cast("bigint")
            )
        )
        is_changed = F.col("changed_in") == batch_id
        if batch_id == 0:
            self._table.overwrite(merge_partial_sessions(new_sessions, self._gap))
        elif self._table.last_batch().filter(is_changed).isEmpty():
            if self._table.batch_count() >= MAX_BATCHES:
                self._table.compact_recent()
            affected_sessions = staged(self._touched_by(new_sessions))
            merged_sessions = merge_partial_sessions(
                new_sessions.union(affected_sessions), self._gap
            )
            self._table.replace(
                merged_sessions, affected_sessions.select("run_id", "session_start")
            )

    def read(self) -> DataFrame:
        """Return the current sessions."""
        return self._table.read().select(*_SESSION_COLUMNS)

    def _touched_by(self, new_sessions: DataFrame) -> DataFrame:
        """Return stored sessions within the session gap of the time range covered by their run's new sessions.

        The time range of the whole batch is pushed down to the scan to skip the files of older sessions.
        """

        def is_within_gap(range_start: Column, range_end: Column) -> Column:
            meets_lower_bound = F.col("session_end") >= add_duration(
                range_start, -self._gap
            )
            return meets_lower_bound & (
                F.col("session_start") <= add_duration(range_end, self._gap)
            )

        candidate_sessions = self._table.read().filter(
            is_within_gap(*time_bounds(new_sessions, "session_start", "session_end"))
        )
        run_bounds = new_sessions.groupBy("run_id").agg(
            F.min("session_start").alias("first"), F.max("session_end").alias("last")
        )
        return (
            lookup(candidate_sessions, run_bounds, ["run_id"])
            .filter(is_within_gap(F.col("first"), F.col("last")))
            .select(new_sessions.columns)
        )


def stream_collector_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = Feed(),
    gap: timedelta = MINUTE,
) -> DataFrame:
    """Maintain each run's capture sessions in ``collector_sessions``. A late capture may merge two sessions."""
    path = f"{resolve_output_folder(spark, out_dir)}/collector_sessions"
    table = SessionTable(spark, path, gap)
    capture_log = Folder(spark, f"{path}_captures")
    capture_log.create("")
    deduplicated = (
        create_file_stream_reader(spark)
        .schema(_CAPTURE_LOG_SCHEMA)
        .parquet(escape_glob(capture_log.path))
        .dropDuplicates(["capture_id"])
    )
    writer = deduplicated.writeStream.option(
        "checkpointLocation", f"{path}_state"
    ).foreachBatch(table.merge)
    merge_query = writer.trigger(
        processingTime=feed.every or "250 milliseconds"
    ).start()

    def log_and_merge_captures(captures: DataFrame) -> None:
        log_records = captures.select(
            "run_id", "capture_id", "captured_at", is_fetched().alias("fetched")
        )
        log_records.hint("rebalance").write.parquet(capture_log.path, "append")
        if error := merge_query.exception():
            raise error
        if not feed.every:
            merge_query.processAllAvailable()

    try:
        run_streaming_job(
            spark, data_dir, "captures", feed, path, log_and_merge_captures
        )
    finally:
        merge_query.stop()
    return table.read()
