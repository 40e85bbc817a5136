"""Tests for looking up archived price quotes for uploaded search terms."""

from pricecrate.jobs.quotes import quote_uploads_from_archive
from pricecrate.sources.table import Table
from tests.support.compare import assert_rows_equal
from tests.support.sheets import build_workbook
from tests.support.tables import (
    time_after_start,
    listing,
    make_upload_row,
    write_dataset,
)


def test_exactly_week_old_quote_is_not_stale_and_future_prices_are_ignored(
    spark, tmp_path
):
    archive_rows = [
        listing("Onion 1 kg", "10", scraped_at=time_after_start(days=-8)),
        listing("Onion bunch", "5", scraped_at=time_after_start(days=-7)),
        listing("Onion 500 g", "20", scraped_at=time_after_start(days=-7)),
        listing("Onion 2 kg", "60", scraped_at=time_after_start(days=-7)),
        listing("Onion 1 kg", "1", scraped_at=time_after_start(seconds=1)),
        listing(
            "Leek", "9", term="Leek", scraped_at=time_after_start(days=-7, seconds=-1)
        ),
    ]
    workbook = build_workbook(["Vegetables"], [" ONION "], ["Leek"], ["N/A"])
    uploads = [
        make_upload_row(1, workbook, ["Hyperpure", "Agmarknet", "Hyperpure"]),
        make_upload_row(2, None),
    ]
    data = write_dataset(
        tmp_path / "in", master_archive=archive_rows, term_workbooks=uploads
    )
    assert_rows_equal(
        quote_uploads_from_archive(spark, data.folder, tmp_path).drop(
            "workbook_id", "term_pos", "site", "pack"
        ),
        [
            (" ONION ", time_after_start(days=-7), "Onion 2 kg", 60, 30, False),
            ("Leek", time_after_start(days=-7, seconds=-1), "Leek", 9, None, True),
            ("N/A", None, None, None, None, True),
        ],
    )
    assert_rows_equal(
        Table(spark, tmp_path / "searches_needed").read().select("search_term"),
        [("Leek",), ("N/A",)],
    )
    assert_rows_equal(
        Table(spark, tmp_path / "unquoted_uploads")
        .read()
        .select("workbook_id", "status"),
        [(2, "missing")],
    )
