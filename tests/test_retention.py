"""Tests for capture retention: pages of expired runs are deleted and their prices are archived."""

from datetime import UTC, datetime

import pytest

from pricecrate.jobs.retention import CaptureStore, expire_captures
from pricecrate.sources.table import Table
from tests.support import pages
from tests.support.compare import assert_rows_equal
from tests.support.model import group_by
from tests.support.tables import (
    time_after_start,
    make_capture_row,
    menu,
    run,
    terms,
    write_dataset,
)

DECEMBER_START = datetime(2024, 12, 1, tzinfo=UTC)


def test_expiry_matches_reference(spark, data, tmp_path):
    runs_by_id = {scrape_run.run_id: scrape_run for scrape_run in data.runs}
    expected_report = []
    expected_retained = []
    expected_archived = []
    for run_id, run_pages in group_by(data.captures, lambda page: page.run_id).items():
        status = (
            "recent"
            if any(page.delivered_at >= DECEMBER_START for page in run_pages)
            else "expired"
        )
        status = (
            "unknown"
            if run_id not in runs_by_id
            else "stopped" if runs_by_id[run_id].stopped_at else status
        )
        removed_pages = [
            page for page in run_pages if status == "expired" and not page.reason
        ]
        rows = (
            [(run_id, *row) for row in data.sheet(runs_by_id[run_id])]
            if status == "expired"
            else []
        )
        removed_bytes = sum(len((page.html or "").encode()) for page in removed_pages)
        expected_report.append(
            (
                run_id,
                status,
                len(run_pages),
                len(run_pages) - len(removed_pages),
                removed_bytes,
                len(rows),
            )
        )
        expected_retained += [
            (page.capture_id, page.html)
            for page in run_pages
            if status != "expired" or page.reason
        ]
        expected_archived += rows

    assert_rows_equal(expire_captures(spark, data.folder, tmp_path), expected_report)
    store = CaptureStore(spark, tmp_path)
    assert_rows_equal(
        store.pages.read().select("capture_id", "html"), expected_retained
    )
    assert_rows_equal(store.archive.read(), expected_archived)


@pytest.mark.parametrize(
    ("table", "write"),
    [("expired_captures", "append"), ("retained_captures/index", "replace")],
)
def test_expiry_recovers_from_write_failure_and_is_idempotent(
    spark, tmp_path, monkeypatch, table, write
):
    valid_capture = make_capture_row("DMart", "Onion", pages.render_dmart_card())
    failed_capture = make_capture_row("JioMart", "Onion", "no cards")
    cutoff_capture = make_capture_row(
        "DMart", "Onion", "", run_id=2, delivered_at=DECEMBER_START
    )
    data = write_dataset(
        tmp_path / "in",
        captures=[
            valid_capture,
            valid_capture,
            failed_capture,
            cutoff_capture,
            *(
                make_capture_row("DMart", "Onion", "", run_id=run_id)
                for run_id in (3, 4)
            ),
        ],
        scrape_runs=[run(1), run(2), run(3, stopped_at=time_after_start(hours=1))],
        run_terms=terms("Onion"),
    )
    original_write = getattr(Table, write)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Table,
            write,
            lambda self, *args: (
                1 / 0 if self.path.endswith(table) else original_write(self, *args)
            ),
        )
        expire_captures(spark, data.folder, tmp_path)

    expected = [(1, "expired", 2, 1, len(valid_capture["html"].encode()), 1)]
    expected += [
        (run_id, status, 1, 1, 0, 0)
        for run_id, status in enumerate(["recent", "stopped", "unknown"], 2)
    ]
    assert_rows_equal(expire_captures(spark, data.folder, tmp_path), expected)
    files_before_rerun = {
        *tmp_path.glob("expired_*/**/*"),
        *tmp_path.glob("retained_*/**/*"),
    }
    assert_rows_equal(expire_captures(spark, data.folder, tmp_path), expected)
    assert files_before_rerun == {
        *tmp_path.glob("expired_*/**/*"),
        *tmp_path.glob("retained_*/**/*"),
    }


def test_expiring_one_run_reads_and_rewrites_only_its_partition(spark, tmp_path):
    run_ids = range(-20, 60)
    captures = [
        make_capture_row(
            "DMart",
            "Onion",
            pages.render_dmart_card(),
            run_id=run_id,
            delivered_at=time_after_start(days=1 if run_id == 25 else 9),
        )
        for run_id in run_ids
    ]
    data = write_dataset(
        tmp_path / "in",
        captures=captures,
        scrape_runs=list(map(run, run_ids)),
        run_terms=terms("Onion", run_id=25),
    )
    expire_captures(
        spark, data.folder, tmp_path, keep_from=time_after_start(), runs_per_range=10
    )

    # Corrupt the files of every other run ID range so that reading one fails the test.
    partitions_dir = tmp_path / "retained_captures" / "parts"
    other_files = [
        file
        for file in partitions_dir.rglob("*.parquet")
        if file.parent.name != "part=2-1"
    ]
    for file in other_files:
        file.write_bytes(b"unreadable")
    report_df = expire_captures(
        spark,
        data.folder,
        tmp_path,
        keep_from=time_after_start(days=2),
        runs_per_range=10,
    )
    assert_rows_equal(
        report_df.select("run_id", "captures_after", "archived_rows"),
        [(run_id, run_id != 25, run_id == 25) for run_id in run_ids],
    )
    assert len({file.parent for file in other_files}) == 7
    assert [folder.name for folder in partitions_dir.glob("edition=2/part=*")] == [
        "part=2-2"
    ]
    assert_rows_equal(
        Table(spark, tmp_path / "freed_folders").read(),
        [(f"file:{partitions_dir}/edition=1/part=2-1",)],
    )


def test_late_capture_for_expired_run_updates_archive(spark, tmp_path):
    page = make_capture_row("DMart", "Onion", pages.render_dmart_card())
    late_menu = menu(
        "DMart",
        "Onion",
        pages.dmart_menu(("1 kg", "₹38")),
        delivered_at=time_after_start(days=5),
    )
    store = CaptureStore(spark, tmp_path)
    static_tables = {"scrape_runs": [run()], "run_terms": terms("Onion")}
    for day, new_captures, expected_state, expected_options in (
        (1, [page], ("expired", 1, 0), ""),
        (2, [late_menu], ("recent", 2, 1), ""),
        (6, [], ("expired", 2, 0), "1 kg: ₹38"),
    ):
        data = write_dataset(
            tmp_path / str(day), captures=new_captures, **static_tables
        )
        report_df = expire_captures(
            spark, data.folder, tmp_path, keep_from=time_after_start(days=day)
        )
        assert_rows_equal(
            report_df.select("status", "captures_before", "captures_after"),
            [expected_state],
        )
        assert_rows_equal(
            store.archive.read().select("dmart_price", "dmart_dropdown_options"),
            [("38", expected_options)],
        )
