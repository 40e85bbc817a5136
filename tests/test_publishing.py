"""Test pre-publish data quality checks and master job metrics against the Python reference model."""

from datetime import timedelta
from fractions import Fraction
from statistics import median

import pytest

from pricecrate.jobs import outputs
from pricecrate.jobs.account import master_job_account
from pricecrate.jobs.publishing import CheckedPrices, publish_checked_runs
from pricecrate.sources.table import Table
from pricecrate.statements import load_statement
from tests.support import pages
from tests.support.compare import assert_rows_equal, rows
from tests.support.model import (
    CARD_LIMITS,
    RETAILERS,
    SITE_NAMES,
    find_card_errors,
    group_by,
)
from tests.support.tables import (
    ARCHIVE_TEXT_COLUMNS,
    time_after_start,
    make_capture_row,
    listing,
    run,
    terms,
    write_dataset,
)


def query_priced_listings(data):
    return [
        row
        for row in data.sql(load_statement("price_listings")).to_pylist()
        if row["price"] is not None
    ]


def product(row):
    return row["site"], row["title"], row["pack"]


def test_publishing_matches_reference(spark, data, tmp_path):
    archive_rows = [
        {
            "run_id": scrape_run.run_id,
            "scraped_at": scrape_run.started_at,
            **dict(zip(ARCHIVE_TEXT_COLUMNS, row[3:], strict=True)),
        }
        for scrape_run in data.finished_runs
        for row in data.sheet(scrape_run)
    ]
    new_listings = query_priced_listings(
        write_dataset(tmp_path / "fresh", master_archive=archive_rows)
    )
    new_listings, history_by_product = group_by(
        new_listings, lambda row: (row["run_id"], row["site"])
    ), group_by(query_priced_listings(data), product)

    def is_price_outlier(row):
        window = row["scraped_at"] - timedelta(days=30), row["scraped_at"]
        other_run_rows = [
            other
            for other in history_by_product[product(row)]
            if other["run_id"] != row["run_id"]
        ]
        prior_prices = [
            other["price"]
            for other in other_run_rows
            if window[0] <= other["scraped_at"] < window[1]
        ]
        return (
            (
                row["price"] > 3 * median(prior_prices)
                or 3 * row["price"] < median(prior_prices)
            )
            if prior_prices
            else None
        )

    expected_report = []
    expected_published = []
    expected_held = []
    for scrape_run in data.finished_runs:
        for site, requests in group_by(
            scrape_run.requests, lambda request: request[0]
        ).items():
            missing_count = sum(
                not data.collection.answer(scrape_run.run_id, site, term)
                for _, _, term in requests
            )
            outlier_flags = [
                flag
                for flag in map(is_price_outlier, new_listings[scrape_run.run_id, site])
                if flag is not None
            ]
            status = (
                "implausible"
                if 10 * sum(outlier_flags) > len(outlier_flags)
                else "published"
            )
            status = "incomplete" if 2 * missing_count > len(requests) else status
            site_rows = [
                (scrape_run.run_id, *row)
                for row in data.collection.sheet(
                    scrape_run.run_id, [site], scrape_run.terms
                )
            ]
            row_counts = (
                (len(site_rows), 0) if status == "published" else (0, len(site_rows))
            )
            expected_report.append(
                (
                    scrape_run.run_id,
                    site,
                    len(requests),
                    missing_count,
                    len(outlier_flags),
                    sum(outlier_flags),
                    status,
                    *row_counts,
                )
            )
            expected_published += site_rows[: row_counts[0]]
            expected_held += [(*row, status) for row in site_rows[: row_counts[1]]]

    assert_rows_equal(
        publish_checked_runs(spark, data.folder, tmp_path), expected_report
    )
    assert_rows_equal(
        CheckedPrices(spark, tmp_path).published.read(), expected_published
    )
    assert_rows_equal(CheckedPrices(spark, tmp_path).held.read(), expected_held)


def test_lookback_boundaries_and_rerun_with_stricter_threshold(
    spark, tmp_path, monkeypatch
):
    cards = {
        "Edge": "45",
        "Dear": "45.01",
        "Cheap": "4.99",
        "Third": "5",
        "Own": "999",
        "Outside": "999",
    }
    archive_rows = [
        listing(title, price, run_id=7, scraped_at=scraped_at)
        for title in ("Edge", "Dear", "Cheap", "Third")
        for price, scraped_at in (
            ("10", time_after_start(days=-30)),
            ("20", time_after_start(microseconds=-1)),
            ("900", time_after_start()),
        )
    ]
    archive_rows += [
        listing(title, "1", run_id=1, scraped_at=time_after_start(days=-2))
        for title in ("Own", "Edge", "Edge")
    ]
    archive_rows += [
        listing(
            "Outside",
            "1",
            run_id=7,
            scraped_at=time_after_start(days=-30, microseconds=-1),
        )
    ]
    data = write_dataset(
        tmp_path / "in",
        captures=[
            make_capture_row(
                "Hyperpure",
                "Onion",
                "".join(pages.render_hyperpure_card(*card) for card in cards.items()),
            )
        ],
        scrape_runs=[run(1, ["Hyperpure", "Agmarknet"])],
        run_terms=terms("Onion", "Leek"),
        master_archive=archive_rows,
    )
    agmarknet_row = (1, "Agmarknet", 1, 1, 0, 0, "incomplete", 0, 0)
    checked_prices = CheckedPrices(spark, tmp_path)
    lenient_report_df = publish_checked_runs(
        spark, data.folder, tmp_path, max_implausible=Fraction(1, 2)
    )
    assert_rows_equal(
        lenient_report_df,
        [agmarknet_row, (1, "Hyperpure", 2, 1, 4, 2, "published", 6, 0)],
    )

    original_write = Table._write
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Table,
            "_write",
            lambda table, *args: (
                1 / 0 if "held_m" in table.path else original_write(table, *args)
            ),
        )
        publish_checked_runs(spark, data.folder, tmp_path)
    assert checked_prices.published.read().isEmpty()
    strict_report_df = publish_checked_runs(spark, data.folder, tmp_path)
    assert_rows_equal(
        strict_report_df,
        [agmarknet_row, (1, "Hyperpure", 2, 1, 4, 2, "implausible", 0, 6)],
    )


def test_job_metrics_match_reference_with_single_parse(
    spark, data, tmp_path, monkeypatch
):
    metrics_by_output = {site: [(0,) * 6] for site in SITE_NAMES}
    for scrape_run in data.finished_runs:
        for site, _, term in scrape_run.requests:
            page = data.collection.winner(scrape_run.run_id, site, term)
            cards = page.cards if page and site in RETAILERS else []
            dropped_flags = [
                bool(find_card_errors(site, card))
                for card in cards[: CARD_LIMITS.get(site)]
            ]
            rows_written = len(data.collection.answer(scrape_run.run_id, site, term))
            metrics_by_output[site].append(
                (
                    1,
                    not rows_written,
                    len(cards),
                    dropped_flags.count(False),
                    dropped_flags.count(True),
                    rows_written,
                )
            )
    metrics_by_output["Master"] = [
        row for metric_rows in metrics_by_output.values() for row in metric_rows
    ]

    parse_calls = []
    original_parse = outputs.parse_pages
    monkeypatch.setattr(
        outputs,
        "parse_pages",
        lambda *args: parse_calls.append(args) or original_parse(*args),
    )
    metrics_df = master_job_account(spark, data.folder, tmp_path)
    assert_rows_equal(
        metrics_df.drop("seconds"),
        [
            (name, *map(sum, zip(*metric_rows, strict=True)))
            for name, metric_rows in metrics_by_output.items()
        ],
    )
    assert [
        (name, seconds > 0)
        for name, seconds in rows(metrics_df.select("output", "seconds").dropna())
    ] == [("Master", True)]
    assert len(parse_calls) == 1
    assert_rows_equal(Table(spark, tmp_path / "master").read(), data.master())
    assert Table(spark, tmp_path / "request_ledger").read().count() == sum(
        row[0] for row in metrics_by_output["Master"]
    )
