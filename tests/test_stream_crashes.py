"""Tests for stream recovery after mid-batch failures and for sessionization using Spark's state store."""

import time
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest

from pricecrate.sources.table import Table
from pricecrate.statements import load_statement
from pricecrate.streaming.batch_log import BatchLog
from pricecrate.streaming.collectors import stream_menu_pairing, stream_site_failures
from pricecrate.streaming.feed import Feed
from pricecrate.streaming.master import stream_master, stream_upload_requests
from pricecrate.streaming.price_alerts import stream_price_drop_alerts
from pricecrate.streaming.sessions import stream_collector_sessions
from tests.support.compare import assert_rows_equal, collect_as_dicts, rows
from tests.support.tables import (
    time_after_start,
    make_capture_row,
    write_dataset,
    write_rows,
)


@pytest.mark.parametrize(
    ("job", "source", "result"),
    [
        (stream_master, "captures", "live_master"),
        (stream_upload_requests, "term_workbooks", "search_queue"),
        (stream_site_failures, "captures", "site_failures"),
        (stream_collector_sessions, "captures", "collector_sessions"),
        (stream_menu_pairing, "captures", "menu_pairs"),
        (stream_price_drop_alerts, "master_archive", "price_drop_alerts"),
    ],
)
def test_output_is_exactly_once_when_every_batch_crashes(
    spark, sample, tmp_path, monkeypatch, job, source, result
):
    """Each of the three micro-batches fails once before its output is written and once immediately after."""
    failure_points = [iter(["before", "after"]) for _ in range(3)]
    original_write = Table._write

    def write_with_injected_failures(table, *args):
        commit_count = len(
            list(tmp_path.glob("*_table_progress/*/checkpoint/commits/[0-9]"))
        )
        failure_point = (
            next(failure_points[commit_count], "none")
            if table.path.endswith(f"/{result}")
            else "none"
        )
        write_result = failure_point == "before" or original_write(table, *args)
        if failure_point != "none":
            raise OSError("made-up crash")
        return write_result

    with monkeypatch.context() as patch:
        patch.setattr(Table, "_write", write_with_injected_failures)
        for _ in range(6):
            with pytest.raises(Exception, match="made-up crash"):
                job(spark, sample.folder, tmp_path)
        streamed_df = job(spark, sample.folder, tmp_path)
    assert not spark.streams.active

    if job is stream_master:
        assert_rows_equal(streamed_df, sample.master())
    elif job in (stream_upload_requests, stream_site_failures):
        assert_rows_equal(
            streamed_df, rows(job(spark, sample.folder, feed=Feed(deliveries=1)))
        )
    else:
        assert_rows_equal(streamed_df, sample.sql(load_statement(result)).to_pylist())
    batches = collect_as_dicts(
        BatchLog(spark, f"{tmp_path}/{result}").read().orderBy("batch_id")
    )
    assert [batch["batch_id"] for batch in batches] == [0, 1, 2]
    assert sum(batch["row_count"] for batch in batches) == len(sample.table(source))
    assert all(
        batch["seconds"] > 0 and batch["started_at"] > batch["newest_arrival"]
        for batch in batches
    )


def test_sessionization_handles_out_of_order_captures_duplicates_and_feed_change(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("pricecrate.streaming.sessions.MAX_BATCHES", 2)
    rng = Random(3)
    captures = [
        make_capture_row(
            "DMart",
            "",
            rng.choice(["", None]),
            run_id=rng.randrange(3),
            captured_at=time_after_start(seconds=seconds),
        )
        for seconds in rng.choices(range(0, 4000, 20), k=250)
    ]
    stream_collector_sessions(
        spark,
        write_dataset(tmp_path / "first", captures=captures[:90]).folder,
        tmp_path,
    )
    for start in (60, 120, 180):
        write_rows(
            tmp_path / "landing" / f"{start}.parquet",
            "captures",
            captures[start : start + 90] * 2,
        )
    streamed_df = stream_collector_sessions(
        spark, tmp_path, tmp_path, Feed(str(tmp_path / "landing"), max_files=1)
    )
    full_dataset = write_dataset(tmp_path / "whole", captures=captures)
    assert_rows_equal(
        streamed_df, full_dataset.sql(load_statement("collector_sessions")).to_pylist()
    )


def test_new_capture_rewrites_only_adjacent_sessions_without_rereading_history(
    spark, tmp_path
):
    feed = Feed(str(tmp_path / "landing"))
    initial_captures = [
        make_capture_row("DMart", "", "", captured_at=time_after_start(minutes=2 * i))
        for i in range(100)
    ]
    write_rows(tmp_path / "landing" / "1.parquet", "captures", initial_captures)
    assert stream_collector_sessions(spark, tmp_path, tmp_path, feed).count() == 100

    # Corrupt the files so that rereading any earlier capture would fail.
    for file in [
        tmp_path / "landing" / "1.parquet",
        *(tmp_path / "collector_sessions_captures").glob("*.parquet"),
    ]:
        file.write_bytes(b"unreadable")
    late_capture = make_capture_row(
        "DMart", "", None, captured_at=time_after_start(minutes=41)
    )
    write_rows(
        tmp_path / "landing" / "2.parquet",
        "captures",
        [late_capture, initial_captures[0], initial_captures[-1]],
    )
    assert stream_collector_sessions(spark, tmp_path, tmp_path, feed).count() == 99
    last_batch_df = Table(spark, tmp_path / "collector_sessions").last_batch()
    assert_rows_equal(
        last_batch_df.drop("changed_in"),
        [(1, time_after_start(minutes=40), time_after_start(minutes=42), 3, 1)],
    )


def test_running_stream_updates_sessions_until_stopped(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    feed = Feed(str(tmp_path / "landing"), "200 milliseconds")
    sessions_table = Table(spark, tmp_path / "collector_sessions")
    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            stream_collector_sessions, spark, tmp_path, tmp_path, feed
        )
        try:
            for count in (1, 2):
                write_rows(
                    tmp_path / f"{count}.parquet",
                    "captures",
                    [make_capture_row("DMart", "", "")],
                )
                (tmp_path / "landing" / f"{count}.parquet").hardlink_to(
                    tmp_path / f"{count}.parquet"
                )
                deadline = time.monotonic() + 90
                while not (
                    sessions_table.exists()
                    and rows(sessions_table.read().select("capture_count"))
                    == [(count,)]
                ):
                    assert time.monotonic() < deadline and not stream_future.done()
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert_rows_equal(stream_future.result().select("capture_count"), [(2,)])
