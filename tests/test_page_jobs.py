"""Compare the record extraction, quarantine and page monitoring jobs with the pure Python reference model."""

from datetime import timedelta
from itertools import pairwise

from pricecrate.jobs.monitoring import (
    card_counts,
    field_fill_rates,
    markup_class_drift,
    stale_result_pages,
)
from pricecrate.jobs.quarantine import (
    dropped_cards,
    quarantine_failed_pages,
    reload_saved_error_pages,
    reprocess_renamed_markup,
)
from pricecrate.jobs.records import (
    market_detail_tables,
    menu_items,
    page_link_records,
    product_cards,
)
from pricecrate.sources.table import Table
from pricecrate.streaming.collectors import stream_site_failures
from tests.support.compare import assert_rows_equal
from tests.support.model import (
    CARD_LIMITS,
    RETAILERS,
    parse_cards,
    parse_commodity_rows,
    find_card_errors,
    group_by,
)
from tests.support.tree import parse, raw

CARD_COLUMNS = {
    "title": "title",
    "price_text": "price",
    "list_price_text": "list_price",
    "offer_text": "offer",
}


def get_retail_pages(data):
    return [page for page in data.captures if page.site in RETAILERS and page.cards]


def get_retail_searches(data):
    searches = (
        search
        for search in data.collection.tries
        if search[1] in RETAILERS and search[2] is not None
    )
    return [(search, data.collection.winner(*search)) for search in searches]


def test_product_cards(spark, data):
    expected = [
        (
            page.capture_id,
            pos,
            page.run_id,
            page.site,
            page.search_term,
            *map(card.get, CARD_COLUMNS.values()),
        )
        for page in get_retail_pages(data)
        for pos, card in enumerate(page.cards)
    ]
    assert_rows_equal(product_cards(spark, data.folder), expected)


def test_menu_items(spark, data):
    expected = [
        (
            page.capture_id,
            pos,
            page.site,
            page.card_pos,
            page.pack_pos,
            *fields,
            None if None in fields else ": ".join(fields),
            is_used,
        )
        for page in data.captures
        if page.kind == "options" and page.site in ("BigBasket", "DMart")
        for pos, (*fields, is_used) in enumerate(page.items)
    ]
    assert_rows_equal(menu_items(spark, data.folder), expected)


def test_market_detail_tables(spark, data):
    expected = [
        (page.capture_id, pos, *row.values())
        for page in data.captures
        if (page.site, page.kind) == ("Agmarknet", "results")
        for pos, row in enumerate(parse_commodity_rows(page.root))
    ]
    assert_rows_equal(market_detail_tables(spark, data.folder), expected)


def test_extracts_link_records_from_unknown_site(spark, data):
    expected = []
    for page in data.table("pages"):
        for pos, item in enumerate(parse(page.html).all("li")):
            links = item.all("a")
            first_href = links[0].attributes.get("href") if links else None
            expected.append(
                (
                    page.page_id,
                    pos,
                    raw(item),
                    first_href,
                    list(map(raw, links)),
                    bool(links),
                )
            )
    assert_rows_equal(page_link_records(spark, data.folder), expected)


def test_card_counts(spark, data):
    expected = []
    for search, page in get_retail_searches(data):
        cards = page.cards if page else []
        limited_cards = cards[: CARD_LIMITS[search[1]]]
        dropped_count = sum(
            bool(find_card_errors(search[1], card)) for card in limited_cards
        )
        expected.append(
            (
                *search,
                len(cards),
                len(limited_cards),
                len(limited_cards) - dropped_count,
                dropped_count,
            )
        )
    assert_rows_equal(card_counts(spark, data.folder), expected)


def test_dropped_cards(spark, data):
    expected = [
        (page.capture_id, pos, *search, find_card_errors(page.site, card))
        for search, page in get_retail_searches(data)
        if page
        for pos, card in enumerate(page.cards[: CARD_LIMITS[page.site]])
        if find_card_errors(page.site, card)
    ]
    assert_rows_equal(dropped_cards(spark, data.folder), expected)


def test_quarantine_failed_pages_is_idempotent(spark, data, tmp_path):
    expected = [
        (
            page.capture_id,
            page.run_id,
            page.site,
            page.search_term,
            page.attempt,
            page.reason,
            page.error,
            page.html,
        )
        for page in data.captures
        if page.reason
    ]
    quarantine_failed_pages(spark, data.folder, tmp_path)
    assert_rows_equal(quarantine_failed_pages(spark, data.folder, tmp_path), expected)


def test_failed_pages_round_trip_through_html_files(spark, data, tmp_path):
    expected = [
        (page.capture_id, page.run_id, page.site, len(page.html.encode()), page.html)
        for page in data.captures
        if page.reason and page.html
    ]
    out_dir = tmp_path / "with space, ünicode and 100%"
    assert_rows_equal(reload_saved_error_pages(spark, data.folder, out_dir), expected)
    assert (
        len(list(tmp_path.rglob("*.html")))
        == len(list((out_dir / "error_pages").rglob("*.html")))
        == len(expected)
    )


def test_renamed_markup_is_recovered(spark, data, tmp_path):
    recovered, unrecovered = [], []
    for page in (
        page
        for page in data.captures
        if (page.site, page.reason) == ("Hyperpure", "no_cards")
    ):
        html = page.html.replace("__dW5IB", "").replace("__Pf25D", "")
        for new, old in (("r8Tq2", "mGd27"), ("k3Vn7", "dW5IB"), ("z6Lc4", "Pf25D")):
            html = html.replace(new, old)
        cards = parse_cards("Hyperpure", parse(html))
        unrecovered += [] if cards else [(page.capture_id, page.html)]
        for pos, card in enumerate(cards):
            if not find_card_errors("Hyperpure", card):
                cells = (
                    card["title"],
                    card["price"],
                    card["title"].partition(",")[0],
                    card["bulk"],
                )
                recovered.append(
                    (page.capture_id, pos, page.run_id, page.search_term, *cells)
                )
    assert_rows_equal(reprocess_renamed_markup(spark, data.folder, tmp_path), recovered)
    assert_rows_equal(
        Table(spark, tmp_path / "unrecovered_pages")
        .read()
        .select("capture_id", "html"),
        unrecovered,
    )


def test_class_drift(spark, data):
    expected, week = [], timedelta(days=7)
    result_pages = (page for page in data.captures if page.is_results and page.fetched)
    for site, pages in group_by(result_pages, lambda page: page.site).items():
        start = min(page.captured_at for page in pages)
        end = max(page.captured_at for page in pages)
        occurrences = {
            (css_class, page.capture_id, page.captured_at)
            for page in pages
            for node in page.root.all()
            for css_class in node.classes
        }
        for css_class, group in group_by(occurrences, lambda row: row[0]).items():
            first_seen = min(row[2] for row in group)
            last_seen = max(row[2] for row in group)
            expected.append(
                (
                    site,
                    css_class,
                    len(group),
                    first_seen,
                    last_seen,
                    first_seen - start > week,
                    end - last_seen > week,
                )
            )
    assert_rows_equal(markup_class_drift(spark, data.folder), expected)


def test_fill_rates(spark, data):
    expected = []
    for (site, day), pages in group_by(
        get_retail_pages(data), lambda page: (page.site, page.captured_at.date())
    ).items():
        for column, field in list(CARD_COLUMNS.items())[
            : 2 if site == "Hyperpure" else 4
        ]:
            values = [card[field] for page in pages for card in page.cards]
            fill_rate = sum(map(bool, values)) / len(values)
            expected.append(
                (
                    site,
                    day,
                    column,
                    len(values),
                    values.count(None),
                    values.count(""),
                    fill_rate,
                )
            )
    assert_rows_equal(field_fill_rates(spark, data.folder), expected)


def test_stale_pages(spark, data):
    expected = []
    for run_site, pages in group_by(
        get_retail_pages(data), lambda page: (page.run_id, page.site)
    ).items():
        search_pages = [page for page in pages if page.search_term is not None]
        for prev_page, page in pairwise(
            sorted(search_pages, key=lambda page: (page.captured_at, page.capture_id))
        ):
            prev_titles, titles = (
                [card["title"] for card in capture.cards]
                for capture in (prev_page, page)
            )
            if (
                prev_titles == titles
                and set(titles) != {None}
                and prev_page.search_term != page.search_term
            ):
                expected.append(
                    (
                        page.capture_id,
                        *run_site,
                        page.search_term,
                        prev_page.capture_id,
                        prev_page.search_term,
                        len(titles),
                    )
                )
    assert_rows_equal(stale_result_pages(spark, data.folder), expected)


def test_streamed_failure_counts(spark, data):
    def get_site_and_hour(page):
        return page.site, page.captured_at.replace(minute=0, second=0, microsecond=0)

    expected = []
    for site_hour, pages in group_by(
        (page for page in data.captures if page.is_results), get_site_and_hour
    ).items():
        error_count, empty_count = (
            [page.reason for page in pages].count(reason)
            for reason in ("fetch_error", "no_cards")
        )
        should_alert = len(pages) >= 5 and 2 * (error_count + empty_count) >= len(pages)
        expected.append(
            (
                *site_hour,
                len(pages),
                error_count,
                empty_count,
                sum(page.late for page in pages),
                should_alert,
            )
        )
    assert_rows_equal(stream_site_failures(spark, data.folder), expected)
