"""Tests that the streaming master table applies site, selector and rule changes retroactively on restart."""

import pytest

from pricecrate.descriptions import parse_site_configs
from pricecrate.jobs.archive import IncrementalMaster
from pricecrate.jobs.master import master_across_redesigns
from pricecrate.plans.master import build_master_from_captures
from pricecrate.plans.pages import price_layouts
from pricecrate.plans.versions import (
    differences,
    fingerprint_layouts,
    is_within_intervals,
)
from pricecrate.sites import SITES
from pricecrate.sources.inputs import read_scrape_inputs, read_table
from pricecrate.sources.table import Table
from pricecrate.streaming.feed import Feed
from pricecrate.streaming.master import stream_master, stream_master_across_redesigns
from tests.support import pages
from tests.support.compare import assert_rows_equal, rows
from tests.support.tables import (
    time_after_start,
    make_capture_row,
    menu,
    run,
    terms,
    write_dataset,
    write_rows,
)

OLD = pages.render_jiomart_card("old")
NEW = pages.render_jiomart_card("new").replace(pages.JM_CARD, "tile")


def make_redesigned_sites(cutover_day, site="JioMart", old_selector=pages.JM_CARD):
    """Return site configs for a simulated redesign, with no overlap between the old and new markup."""
    cutover_time = time_after_start(days=cutover_day).isoformat()
    versions = [
        {"number": 1, "valid_to": cutover_time},
        {"number": 2, "valid_from": cutover_time, "renamed": {old_selector: "tile"}},
    ]
    return parse_site_configs([{"name": site, "versions": versions}])


def get_titles_by_term(master_df):
    return dict(rows(master_df.select("search_term", "jiomart_title")))


@pytest.fixture
def searches(tmp_path):
    """Return a dataset folder and a feed whose landing folder contains the dataset's captures."""
    pages_by_term = {
        "before": (0, OLD + NEW),
        "redesigned": (2, NEW),
        "both": (2, OLD + NEW),
        "stale": (2, OLD),
    }
    captures = [
        make_capture_row("JioMart", term, html, captured_at=time_after_start(days=day))
        for term, (day, html) in pages_by_term.items()
    ]
    write_rows(tmp_path / "landing" / "1.parquet", "captures", captures * 2)
    data = write_dataset(
        tmp_path / "in", scrape_runs=[run()], run_terms=terms(*pages_by_term)
    )
    return data.folder, Feed(str(tmp_path / "landing"))


def test_retroactively_configured_redesign_matches_batch_result(spark, data, tmp_path):
    feed = Feed(deliveries=1)
    initial_df = stream_master_across_redesigns(
        spark, data.folder, tmp_path, feed, SITES
    )
    assert_rows_equal(initial_df.drop("capture_id", "markup_version"), data.master())
    backfilled_df = stream_master_across_redesigns(spark, data.folder, tmp_path, feed)
    assert_rows_equal(backfilled_df, rows(master_across_redesigns(spark, data.folder)))


def test_backfill_reprocesses_only_changed_interval_and_runs_once(
    spark, tmp_path, searches
):
    folder, feed = searches
    master = IncrementalMaster(spark, folder, f"{tmp_path}/live_master")
    assert get_titles_by_term(stream_master(spark, folder, tmp_path, feed)) == {
        "before": "old",
        "both": "old",
        "stale": "old",
    }
    assert_rows_equal(
        master.failed_pages().select("search_term", "reason", "html"),
        [("redesigned", "no_cards", NEW)],
    )

    for _ in range(2):
        backfilled_df = stream_master(
            spark, folder, tmp_path, feed, make_redesigned_sites(1)
        )
        expected = [("before", "old"), ("redesigned", "new"), ("both", "new")]
        assert_rows_equal(
            backfilled_df.select("search_term", "jiomart_title"), expected
        )
    facts_table = Table(spark, tmp_path / "live_master_facts")
    assert facts_table.batch_count() == 2
    assert set(rows(facts_table.last_batch().select("search_term"))) == {
        ("redesigned",),
        ("both",),
        ("stale",),
    }
    assert_rows_equal(master.rereads.read(), [(2, "JioMart", "results", 3, 1, 1, 0)])
    assert_rows_equal(
        master.failed_pages().select("search_term", "html"), [("stale", OLD)]
    )


def test_pages_without_cards_are_recovered_after_source_file_is_emptied(
    spark, tmp_path, searches
):
    folder, feed = searches
    stream_master(spark, folder, tmp_path, feed)
    write_rows(tmp_path / "landing" / "1.parquet", "captures", [])
    master_df = stream_master(spark, folder, tmp_path, feed, make_redesigned_sites(1))
    assert get_titles_by_term(master_df) == {
        "before": "old",
        "redesigned": "new",
        "both": "old",
        "stale": "old",
    }
    assert_rows_equal(
        Table(spark, tmp_path / "live_master_rereads").read(),
        [(2, "JioMart", "results", 3, 1, 0, 2)],
    )


@pytest.mark.parametrize(
    ("table", "sites", "expected"),
    [
        (
            "live_master",
            make_redesigned_sites(1),
            {"before": "old", "redesigned": "new", "both": "new"},
        ),
        (
            "live_master_rereads",
            SITES,
            {"before": "old", "both": "old", "stale": "old"},
        ),
    ],
)
def test_interrupted_backfill_is_completed_or_rolled_back(
    spark, tmp_path, monkeypatch, searches, table, sites, expected
):
    (folder, feed), original_write = searches, Table._write
    stream_master(spark, folder, tmp_path, feed)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Table,
            "_write",
            lambda self, *args: (
                1 / 0 if self.path.endswith(table) else original_write(self, *args)
            ),
        )
        stream_master(spark, folder, tmp_path, feed, make_redesigned_sites(1))
    master_df = stream_master(spark, folder, tmp_path, feed, sites)
    assert_rows_equal(
        master_df.select("search_term", "jiomart_title"), expected.items()
    )


def test_late_arriving_page_joins_with_reparsed_menu(spark, tmp_path):
    data = write_dataset(tmp_path / "in", scrape_runs=[run()], run_terms=terms("Onion"))
    html = pages.dmart_menu(("old", "₹1")) + pages.dmart_menu(("new", "₹2")).replace(
        pages.DM_MENU, "tile"
    )
    feed = Feed(str(tmp_path / "landing"))
    menu_captures = [menu("DMart", "Onion", html)]
    write_rows(tmp_path / "landing" / "1.parquet", "captures", menu_captures)
    stream_master(spark, data.folder, tmp_path, feed)
    write_rows(
        tmp_path / "landing" / "2.parquet",
        "captures",
        [make_capture_row("DMart", "Onion", pages.render_dmart_card())],
    )
    master_df = stream_master(
        spark,
        data.folder,
        tmp_path,
        feed,
        make_redesigned_sites(0, "DMart", pages.DM_MENU),
    )
    assert_rows_equal(master_df.select("dmart_dropdown_options"), [("new: ₹2",)])


def test_cutover_change_invalidates_only_affected_interval_and_pushes_down_filter(
    spark, sample, capsys
):
    old_fingerprints, new_fingerprints = (
        fingerprint_layouts(price_layouts(make_redesigned_sites(day))) for day in (1, 5)
    )
    (stale_interval,) = differences(old_fingerprints, new_fingerprints)
    assert stale_interval[:4] == (
        "JioMart",
        "results",
        *(time_after_start(days=day).timestamp() * 10**6 for day in (1, 5)),
    )
    read_table(spark, sample.folder, "captures").filter(
        is_within_intervals([stale_interval])
    ).explain("formatted")
    pushed_filters = next(
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    )
    assert (
        "EqualTo(site,JioMart)" in pushed_filters
        and "LessThan(captured_at" in pushed_filters
    )


def make_retailer_config(name, *fields, **rules):
    """Return a test retailer config that selects each field by the CSS class of the same name."""
    return {
        "name": name,
        "card": {"tag": "li"},
        "fields": {field: {"has_class": field} for field in fields},
    } | rules


def test_retailers_can_be_added_updated_and_removed_across_restarts(spark, tmp_path):
    card = '<li><b class="title">Onion</b><b class="farm">Nashik</b><b class="grade">A</b></li>'
    captures = [
        make_capture_row("JioMart", "Onion", OLD),
        make_capture_row("Stall", "Onion", card * 2),
        make_capture_row("Cart", "Onion", card),
    ]
    data = write_dataset(
        tmp_path / "in",
        captures=[*captures, make_capture_row("Stall", "Leek", card, attempt=2)],
        scrape_runs=[run(1, ["JioMart", "Stall", "Cart"])],
        run_terms=terms("Onion", "Leek"),
    )
    for site_configs, expected_count in (
        ([], 1),
        ([make_retailer_config("Stall", "title", "farm")], 3),
        (
            [
                make_retailer_config("Cart", "grade"),
                make_retailer_config("Stall", "title", "farm", max_attempts=2),
            ],
            5,
        ),
        ([make_retailer_config("Stall", "title", card_limit=1)], 2),
    ):
        sites = parse_site_configs(site_configs)
        streamed_df = stream_master(
            spark, data.folder, tmp_path, Feed(deliveries=1), sites
        )
        batch_df = build_master_from_captures(
            *read_scrape_inputs(spark, data.folder), sites
        )
        assert (streamed_df.columns, streamed_df.count()) == (
            batch_df.columns,
            expected_count,
        )
        assert_rows_equal(streamed_df, rows(batch_df))
    assert (
        Table(spark, tmp_path / "live_master_rereads")
        .read()
        .filter("gone > 0")
        .isEmpty()
    )


def test_rule_change_applies_without_rereading_pages_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    cards = '<li><b class="title">Plain</b></li><li><b class="offer">Nameless</b></li>'
    data = write_dataset(
        tmp_path / "in", scrape_runs=[run(1, ["Stall"])], run_terms=terms("Onion")
    )
    write_rows(
        tmp_path / "landing" / "1.parquet",
        "captures",
        [make_capture_row("Stall", "Onion", cards)],
    )

    def run_stream(**rules):
        sites = parse_site_configs(
            [make_retailer_config("Stall", "title", "offer", **rules)]
        )
        master_df = stream_master(
            spark, data.folder, tmp_path, Feed(str(tmp_path / "landing")), sites
        )
        return master_df.select("stall_title", "stall_offer")

    assert_rows_equal(run_stream(), [("Plain", ""), ("", "Nameless")])
    # Corrupt the source file so that rereading the page would fail.
    (tmp_path / "landing" / "1.parquet").write_bytes(b"unreadable")
    strict_rules = {"required": ["title"], "defaults": {"offer": "None"}}
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "_write", lambda *_: 1 / 0)
        run_stream(**strict_rules)
    assert_rows_equal(run_stream(**strict_rules), [("Plain", "None")])
