"""Test the run audit jobs against the Python reference model."""

from collections import Counter
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from statistics import fmean

from pricecrate.jobs.run_checks import (
    jiomart_location_check,
    missing_requests,
    resume_stopped_runs,
    retry_outcomes,
    run_report,
    term_coverage,
)
from tests.support.compare import assert_rows_equal
from tests.support.model import MAX_ATTEMPTS, RETAILERS, group_by
from tests.support.tree import get_visible_text


def to_rounded_seconds(duration):
    return (Decimal(duration // timedelta(microseconds=1)) / 10**6).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    )


def get_missing_reason(data, run_id, site, term):
    attempts = data.collection.tries.get((run_id, site, term), [])
    checks = {
        "not_captured": attempts,
        "fetch_error": any(page.fetched for page in attempts),
        "no_cards": any(page.cards for page in attempts),
        "incomplete": data.collection.answer(run_id, site, term),
    }
    return next((reason for reason, passed in checks.items() if not passed), None)


def get_page_locations(data):
    pages = [
        page
        for page in data.captures
        if (page.site, page.kind) == ("JioMart", "location")
    ]
    return [
        (page, get_visible_text(page.root.first(id="delivery_city_pincode")))
        for page in pages
    ]


def test_missing_requests(spark, data):
    request_outcomes = [
        (
            run.run_id,
            site,
            term_pos,
            term,
            get_missing_reason(data, run.run_id, site, term),
        )
        for run in data.runs
        for site, term_pos, term in run.requests
    ]
    assert_rows_equal(
        missing_requests(spark, data.folder),
        [row for row in request_outcomes if row[-1]],
    )


def test_resume_queue_for_stopped_runs(spark, data):
    expected = []
    for run in (run for run in data.runs if run.stopped_at):
        queue = []
        for site, term_pos, term in run.requests:
            attempt_numbers = [
                page.attempt
                for page in data.collection.tries.get((run.run_id, site, term), [])
            ]
            if (
                not data.collection.winner(run.run_id, site, term)
                and MAX_ATTEMPTS[site] not in attempt_numbers
            ):
                queue.append(
                    (
                        run.run_id,
                        site,
                        term_pos,
                        term,
                        max(attempt_numbers, default=0) + 1,
                        len(queue),
                    )
                )
        expected += queue
    assert_rows_equal(resume_stopped_runs(spark, data.folder), expected)


def test_term_coverage(spark, data):
    requests = [
        (term, site, not get_missing_reason(data, run.run_id, site, term))
        for run in data.finished_runs
        for site, _, term in run.requests
        if site in RETAILERS
    ]
    expected = []
    for term, term_requests in group_by(requests, lambda request: request[0]).items():
        outcomes_by_site = [
            [succeeded for _, site, succeeded in term_requests if site == retailer]
            for retailer in RETAILERS
        ]
        success_count = sum(map(sum, outcomes_by_site))
        expected.append(
            (
                term,
                len(term_requests),
                success_count,
                *(
                    fmean(outcomes) if outcomes else None
                    for outcomes in outcomes_by_site
                ),
                success_count == 0,
            )
        )
    assert_rows_equal(term_coverage(spark, data.folder), expected)


def test_retry_outcomes(spark, data):
    expected = []
    for (run_id, site, term), attempts in data.collection.tries.items():
        if site != "DMart" or term is None:
            continue
        attempt_numbers, started_at = {page.attempt for page in attempts}, min(
            page.captured_at for page in attempts
        )
        if successful_page := data.collection.winner(run_id, site, term):
            failed_count = sum(
                attempt < successful_page.attempt for attempt in attempt_numbers
            )
            expected.append(
                (
                    run_id,
                    term,
                    successful_page.attempt,
                    successful_page.capture_id,
                    failed_count,
                    to_rounded_seconds(successful_page.captured_at - started_at),
                )
            )
        else:
            expected.append((run_id, term, None, None, len(attempt_numbers), None))
    assert_rows_equal(retry_outcomes(spark, data.folder), expected)


def test_location_check(spark, data):
    expected = [
        (page.capture_id, page.run_id, text, "122001" in (text or ""))
        for page, text in get_page_locations(data)
    ]
    assert_rows_equal(jiomart_location_check(spark, data.folder), expected)


def test_run_report(spark, data):
    captures_by_run = group_by(data.captures, lambda capture: capture.run_id)
    locations_by_run = group_by(
        sorted(get_page_locations(data), key=lambda pair: pair[0].capture_id),
        lambda pair: pair[0].run_id,
    )
    quarantine_counts = Counter(page.run_id for page in data.captures if page.reason)
    expected = []
    for run in data.runs:
        capture_times = [capture.captured_at for capture in captures_by_run[run.run_id]]
        latest_location = max(
            locations_by_run[run.run_id],
            key=lambda pair: pair[0].captured_at,
            default=None,
        )
        expected.append(
            (
                run.run_id,
                run.stopped_at is not None,
                len(run.requests),
                sum(
                    bool(get_missing_reason(data, run.run_id, site, term))
                    for site, _, term in run.requests
                ),
                quarantine_counts[run.run_id],
                0 if run.stopped_at else len(data.sheet(run)),
                latest_location and "122001" in (latest_location[1] or ""),
                (
                    to_rounded_seconds(max(capture_times) - min(capture_times))
                    if capture_times
                    else None
                ),
            )
        )
    assert_rows_equal(run_report(spark, data.folder), expected)
