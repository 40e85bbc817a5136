"""File sources, triggers and checkpoints for the streaming jobs."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from pricecrate.functions.times import HOUR, time_slot
from pricecrate.operators.columns import union_all
from pricecrate.operators.incremental import NUM_BUCKETS
from pricecrate.sources.files import scan_files
from pricecrate.sources.filesystem import Folder
from pricecrate.sources.inputs import read_table, stream_table, table_path
from pricecrate.sources.schemas import SCHEMAS
from pricecrate.sources.table import Table
from pricecrate.streaming.batch_log import BatchLog, observe_batch_metrics

type Merge = Callable[[DataFrame], object]

# The arrival timestamp column of each input table.
_ARRIVAL_TIME_COLUMNS = {
    "captures": "delivered_at",
    "term_workbooks": "uploaded_at",
    "master_archive": "scraped_at",
}


@dataclass(frozen=True)
class Feed:
    """Source configuration for streaming the Parquet files of an input table.

    Attributes:
        landing: The landing folder for new files. If ``None``, the input table's own files are streamed.
        every: The trigger interval, such as ``"1 minute"``; the job then runs until it is
            stopped. If ``None``, the job processes the available files and exits.
        max_files: The maximum number of files per batch.
        deliveries: The number of splits in which the input table's files are read, by the rows' arrival hour. The
            job stops after each split and resumes from its checkpoint. Each split costs one scan.
        buckets: The number of buckets in the job's fact log. A batch reads back only the buckets it affects.
    """

    landing: str | None = None
    every: str | None = None
    max_files: int | None = None
    deliveries: int = 3
    buckets: int = NUM_BUCKETS


def create_file_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Create a reader that accepts files of any age. By default, Spark skips files a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def start_merge_stream(
    spark: SparkSession, table: str, feed: Feed, checkpoint_path: str, merge_fn: Merge
) -> StreamingQuery:
    """Start a query that calls ``merge_fn`` on each batch of landed files, resuming from ``checkpoint_path``."""
    return _create_stream_writer(
        _read_landing_stream(spark, table, feed), feed.every, checkpoint_path, merge_fn
    ).start()


def run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    table: str,
    feed: Feed,
    path: str,
    merge_fn: Merge,
) -> None:
    """Run a job that writes to ``path`` until its ``feed`` of ``table`` ends, recording metrics in a ``BatchLog``."""
    if feed.landing:
        streams = [
            (_read_landing_stream(spark, table, feed), feed.every, f"{path}_progress")
        ]
    else:
        streams = _iter_pending_streams(spark, data_dir, table, feed, path)
    with BatchLog(spark, path) as log:
        for df, trigger_interval, checkpoint_path in streams:
            log.await_end(
                _create_stream_writer(
                    observe_batch_metrics(df, _ARRIVAL_TIME_COLUMNS[table]),
                    trigger_interval,
                    checkpoint_path,
                    merge_fn,
                )
                .queryName(log.name)
                .start()
            )
    if not Table(spark, path).exists():
        merge_fn(spark.createDataFrame([], SCHEMAS[table]))


def read_feed_snapshot(
    spark: SparkSession, data_dir: str, table: str, feed: Feed
) -> DataFrame:
    """Batch-read all rows currently in the ``feed``, whether or not a stream has processed them."""
    if feed.landing:
        return (
            spark.read.schema(SCHEMAS[table])
            .option("recursiveFileLookup", True)
            .parquet(feed.landing)
        )
    return read_table(spark, data_dir, table)


def _read_landing_stream(spark: SparkSession, table: str, feed: Feed) -> DataFrame:
    reader = create_file_stream_reader(spark, feed.max_files).schema(SCHEMAS[table])
    return reader.option("recursiveFileLookup", True).parquet(feed.landing)


def _iter_pending_streams(
    spark: SparkSession, data_dir: str, table: str, feed: Feed, path: str
) -> Iterator[tuple[DataFrame, str | None, str]]:
    """Yield the stream, trigger interval and checkpoint path for each pending query run.

    Each split is a separate source, so the checkpoint tracks which splits of which files are done. Spark replays an
    unfinished batch using the sources it is restarted with, and a source that isn't open would return no rows. A split
    is therefore marked as open before it is first read, so that a restart uses exactly the sources of the last run.
    """
    rewrite_count = _count_input_rewrites(spark, data_dir, table, path)
    progress_folder = Folder(
        spark, f"{path}_table_progress/{feed.deliveries}-{rewrite_count}"
    )
    row_split = F.pmod(
        time_slot(F.col(_ARRIVAL_TIME_COLUMNS[table]), HOUR), F.lit(feed.deliveries)
    )

    def read_split(split: int, is_open: bool) -> DataFrame:
        reader = create_file_stream_reader(spark, feed.max_files).option(
            "pathGlobFilter", "*" if is_open else "no-file-yet"
        )
        return stream_table(spark, data_dir, table, reader).filter(row_split == split)

    opened_splits = progress_folder.numbers("opened", r"(\d+)")
    for current_split in range(max(opened_splits, default=0), feed.deliveries):
        if current_split not in opened_splits:
            progress_folder.write_text(f"opened/{current_split}", "")
        df = union_all(
            read_split(split, split <= current_split)
            for split in range(feed.deliveries)
        )
        yield df, (
            feed.every if current_split == feed.deliveries - 1 else None
        ), f"{progress_folder.path}/checkpoint"


def _count_input_rewrites(
    spark: SparkSession, data_dir: str, table: str, path: str
) -> int:
    """Count how often an input file was found modified in place, which a checkpoint cannot detect.

    Each rewrite starts a new checkpoint that reprocesses all files. The files of stored tables are immutable.
    """
    if Table(spark, f"{data_dir}/{table}").exists():
        return 0
    versions_table = Table(spark, f"{path}_input_files")
    files = scan_files(spark, table_path(data_dir, table)).drop("content")
    known_versions = versions_table.overwrite(
        files.union(versions_table.read()).distinct()
        if versions_table.exists()
        else files
    ).read()
    return known_versions.agg(F.count("*") - F.count_distinct("path")).first()[0]


def _create_stream_writer(
    df: DataFrame, trigger_interval: str | None, checkpoint_path: str, merge_fn: Merge
) -> DataStreamWriter:
    writer = df.writeStream.option("checkpointLocation", checkpoint_path)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(lambda batch, _: merge_fn(batch))
