"""Test the site table, master table and archive jobs against the Python reference model."""

from collections import Counter
from itertools import count
from pathlib import Path

import pytest

from pricecrate.jobs import site_prices
from pricecrate.jobs.archive import (
    append_master_rows,
    merge_late_captures,
    merge_runs_into_archive,
)
from pricecrate.jobs.backfill import restartable_master_backfill
from pricecrate.jobs.downloads import deliver_run_workbooks
from pricecrate.jobs.master import (
    master_prices,
    master_source_order,
    output_manifest,
    stopped_run_outputs,
)
from pricecrate.sources.table import Table
from pricecrate.streaming.master import stream_master
from tests.support.compare import assert_rows_equal, collect_as_dicts
from tests.support.model import HEADERS, SITE_NAMES, PriceCollection, group_by
from tests.support.sheets import read_first_sheet

COLUMNS = [header.lower().replace(" ", "_") for header in HEADERS]
SOURCE_INDEX = 4 + COLUMNS.index("source")


def expected_site_rows(data, site, required_fields=None):
    if site == "Agmarknet":
        requests = {(capture.run_id, -1, "N/A") for capture in data.captures}
    else:
        requests = [
            (row.run_id, row.term_pos, row.search_term)
            for row in data.table("run_terms")
        ]
    return [
        {
            "run_id": run_id,
            "term_pos": term_pos,
            "card_pos": card_pos,
            "item_pos": item_pos,
            "search_term": term,
        }
        | dict(
            zip(
                (name for name in COLUMNS if name.startswith(site.lower())),
                site_values,
                strict=True,
            )
        )
        | {"source": site}
        for run_id, term_pos, term in requests
        if term is not None
        for card_pos, item_pos, site_values in data.collection.answer(
            run_id, site, term, required_fields
        )
    ]


def get_captures_until_stop(data, run):
    run_captures = (
        capture
        for capture in data.captures
        if capture.run_id == run.run_id and capture.site in run.selected_sites
    )
    return [
        capture
        for capture in run_captures
        if run.stopped_at is None or capture.captured_at <= run.stopped_at
    ]


def count_stored_rows_by_source(data, run):
    return Counter(
        row[SOURCE_INDEX - 1]
        for row in data.sheet(run, PriceCollection(get_captures_until_stop(data, run)))
    )


def expected_new_archive_rows(data):
    return [
        (run.run_id, row_pos, run.started_at, *row[3:])
        for run in data.finished_runs
        for row_pos, row in enumerate(data.sheet(run))
    ]


@pytest.mark.parametrize(
    ("site", "without"),
    [
        ("Agmarknet", {"term_pos"}),
        ("BigBasket", set()),
        ("DMart", {"card_pos", "item_pos"}),
        ("Hyperpure", {"item_pos"}),
        ("JioMart", {"card_pos", "item_pos"}),
    ],
)
def test_site_table_matches_reference(spark, data, site, without):
    result_df = getattr(site_prices, f"{site.lower()}_prices")(spark, data.folder)
    expected = [
        {name: value for name, value in row.items() if name not in without}
        for row in expected_site_rows(data, site)
    ]
    assert all(list(row) == result_df.columns for row in expected[:1])
    assert_rows_equal(result_df, expected)


def test_undiscounted_products_are_recovered(spark, data):
    strict_rows = {tuple(row.values()) for row in expected_site_rows(data, "BigBasket")}
    lenient_rows = [
        tuple(row.values())
        for row in expected_site_rows(data, "BigBasket", ["brand", "name", "price"])
    ]
    result_df = site_prices.bigbasket_prices_with_undiscounted(spark, data.folder)
    assert_rows_equal(
        result_df, [(*row, row not in strict_rows) for row in lenient_rows]
    )


def test_master_job_writes_master_site_and_quarantine_tables(spark, data, tmp_path):
    master_df = master_prices(spark, data.folder, tmp_path)
    assert master_df.columns == ["run_id", "term_pos", "card_pos", "item_pos", *COLUMNS]
    assert_rows_equal(master_df, data.master())

    selected_run_sites = {
        (run.run_id, site) for run in data.finished_runs for site in run.selected_sites
    }
    for site in SITE_NAMES:
        expected = [
            row
            for row in expected_site_rows(data, site)
            if (row["run_id"], site) in selected_run_sites
        ]
        assert_rows_equal(Table(spark, tmp_path / site.lower()).read(), expected)
    expected_failures = [
        (page.capture_id, page.reason)
        for page in data.captures
        if page.reason and (page.run_id, page.site) in selected_run_sites
    ]
    assert_rows_equal(
        Table(spark, tmp_path / "failed_run_pages")
        .read()
        .select("capture_id", "reason"),
        expected_failures,
    )


def test_streaming_master_matches_batch(spark, data):
    assert_rows_equal(stream_master(spark, data.folder), data.master())


def test_source_order(spark, data):
    expected = [
        (run.run_id, row[SOURCE_INDEX - 1], *row[:4], row_pos)
        for run in data.finished_runs
        for row_pos, row in zip(count(), data.sheet(run))
    ]
    assert_rows_equal(master_source_order(spark, data.folder), expected)


def test_stopped_runs_write_site_tables_but_no_master_rows(spark, data, tmp_path):
    expected = []
    for run in (run for run in data.runs if run.stopped_at):
        visited_sites = [
            site
            for site in SITE_NAMES
            if any(
                capture.site == site for capture in get_captures_until_stop(data, run)
            )
        ]
        for site in set(SITE_NAMES) & set(run.selected_sites):
            status = (
                "skipped"
                if site not in visited_sites
                else "interrupted" if site == visited_sites[-1] else "finished"
            )
            expected.append(
                (run.run_id, site, status, count_stored_rows_by_source(data, run)[site])
            )
    assert_rows_equal(stopped_run_outputs(spark, data.folder, tmp_path), expected)
    assert Table(spark, tmp_path / "master").read().isEmpty()


def test_manifest(spark, data, tmp_path):
    expected = []
    for run in data.runs:
        counts = count_stored_rows_by_source(data, run)
        counts["Master"] = 0 if run.stopped_at else counts.total()
        for output in [*set(SITE_NAMES) & set(run.selected_sites), "Master"]:
            expected.append(
                (
                    run.run_id,
                    output,
                    f"{output}_data.xlsx",
                    counts[output],
                    counts[output] == 0,
                )
            )
    assert_rows_equal(output_manifest(spark, data.folder, tmp_path), expected)
    manifest = collect_as_dicts(
        Table(spark, tmp_path / "manifest").read().filter("NOT missing")
    )
    assert all(
        Table(spark, table).exists() for table in {row["table"] for row in manifest}
    )
    for row in manifest:
        assert (
            len(
                read_first_sheet(
                    Path(row["location"].removeprefix("file:")).read_bytes()
                )
            )
            == 1 + row["row_count"]
        )


def test_exports_workbooks_for_each_run(spark, data, tmp_path):
    expected_sheets = {}
    for run in data.runs:
        captures = get_captures_until_stop(data, run)
        master_rows = [
            list(row[3:]) for row in data.sheet(run, PriceCollection(captures))
        ]
        visited_sites = (
            {page.site for page in captures}
            if run.stopped_at
            else set(run.selected_sites)
        )
        for site in visited_sites.intersection(SITE_NAMES):
            headers = [
                "Search Term",
                *(header for header in HEADERS if header.startswith(site)),
                "Source",
            ]
            projected_rows = [
                [row[HEADERS.index(header)] for header in headers]
                for row in master_rows
            ]
            expected_sheets[run.run_id, site] = [
                headers,
                *(row for row in projected_rows if row[-1] == site),
            ]
            if not run.stopped_at:
                expected_sheets[run.run_id, "Master"] = [HEADERS, *master_rows]

    assert_rows_equal(
        deliver_run_workbooks(spark, data.folder, tmp_path),
        [
            (*key, f"{key[1]}_data.xlsx", *row)
            for key, rows in expected_sheets.items()
            for row in enumerate(rows, -1)
        ],
    )
    actual_sheets = {
        (int(path.parent.name), path.name): read_first_sheet(path.read_bytes())
        for path in tmp_path.rglob("*.xlsx")
    }
    assert actual_sheets == {
        (run_id, f"{output}_data.xlsx"): {
            row_number: {col_index: text for col_index, text in enumerate(row) if text}
            for row_number, row in enumerate(rows, 1)
        }
        for (run_id, output), rows in expected_sheets.items()
    }


def test_backfill_with_restart(spark, data, tmp_path):
    runs_by_day = group_by(data.finished_runs, lambda run: run.started_at.date())
    expected = [
        (day, len(runs), sum(len(data.sheet(run)) for run in runs))
        for day, runs in runs_by_day.items()
    ]
    assert_rows_equal(
        restartable_master_backfill(spark, data.folder, tmp_path), expected
    )
    assert_rows_equal(
        Table(spark, tmp_path / "master_by_day").read().drop("run_date"), data.master()
    )


def test_append_keeps_existing_and_new_rows(spark, data):
    expected = [
        vars(row) for row in data.table("master_archive")
    ] + expected_new_archive_rows(data)
    assert_rows_equal(append_master_rows(spark, data.folder), expected)


def test_merge_replaces_whole_runs(spark, data):
    rebuilt_run_ids = {run.run_id for run in data.finished_runs}
    unchanged_rows = [
        vars(row)
        for row in data.table("master_archive")
        if row.run_id not in rebuilt_run_ids
    ]
    assert_rows_equal(
        merge_runs_into_archive(spark, data.folder),
        unchanged_rows + expected_new_archive_rows(data),
    )


def test_late_captures_update_stored_master(spark, data, tmp_path):
    on_time_collection = PriceCollection(
        capture for capture in data.captures if not capture.late
    )
    old_by_key, new_by_key = (
        {(*row[:4], row[SOURCE_INDEX]): row for row in rows}
        for rows in (data.master(on_time_collection), data.master())
    )
    expected = [
        ("delete", *row) for key, row in old_by_key.items() if key not in new_by_key
    ]
    expected += [
        ("update" if key in old_by_key else "insert", *row)
        for key, row in new_by_key.items()
        if old_by_key.get(key) != row
    ]
    assert_rows_equal(merge_late_captures(spark, data.folder, tmp_path), expected)
    assert_rows_equal(
        Table(spark, tmp_path / "live_master").read(), new_by_key.values()
    )
