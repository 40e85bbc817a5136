"""Per-batch streaming metrics, such as row count and duration, collected without an extra pass over the data."""

import json
from threading import Event
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from pricecrate.sources.filesystem import Folder, escape_glob

_OBSERVATION_NAME = "arrivals"
_SCHEMA = "batch_id bigint, started_at timestamp, seconds double, row_count bigint, newest_micros bigint"
_TIMEOUT_SECONDS = 30


def observe_batch_metrics(df: DataFrame, arrival_col: str) -> DataFrame:
    """Attach observed metrics that report each batch's row count and latest ``arrival_col`` timestamp."""
    return df.observe(
        _OBSERVATION_NAME,
        F.count("*").alias("row_count"),
        F.max(F.unix_micros(arrival_col)).alias("newest_micros"),
    )


class BatchLog(StreamingQueryListener):
    """Context manager that writes a JSON file to ``<path>_batches`` for each completed batch of the query ``name``.

    Logging is at-most-once: a batch is logged after Spark commits it, so a crash in between loses only its log entry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._session = spark
        self._folder = Folder(spark, f"{path}_batches")
        self._ended = {}
        self.name = self._folder.path

    def read(self) -> DataFrame:
        """Return the ``batch_id``, ``started_at``, ``seconds``, ``row_count`` and ``newest_arrival`` of each batch."""
        batches = self._session.read.json(
            escape_glob(self._folder.path), _SCHEMA, pathGlobFilter="*.json"
        )
        return batches.withColumn(
            "newest_arrival", F.timestamp_micros("newest_micros")
        ).drop("newest_micros")

    def await_end(self, query: StreamingQuery) -> None:
        """Block until ``query`` has terminated, successfully or not, and all its batches have been logged."""
        try:
            query.awaitTermination()
        finally:
            query.stop()
            self._ended.setdefault(str(query.runId), Event()).wait(_TIMEOUT_SECONDS)

    def __enter__(self) -> Self:
        self._folder.create("")
        self._session.streams.addListener(self)
        return self

    def __exit__(self, *_) -> None:
        self._session.streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.name == self.name and "addBatch" in progress.durationMs:
            metrics = progress.observedMetrics.get(_OBSERVATION_NAME)
            entry = {
                "batch_id": progress.batchId,
                "started_at": progress.timestamp,
                "seconds": progress.batchDuration / 1000,
            }
            entry |= metrics.asDict() if metrics else {"row_count": 0}
            self._folder.write_text(
                f"{progress.id}-{progress.batchId}.json", json.dumps(entry)
            )

    def onQueryTerminated(self, event) -> None:
        self._ended.setdefault(str(event.runId), Event()).set()
