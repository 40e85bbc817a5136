"""Tests for markup versioning, config-defined sites and schema evolution when a site is added."""

import json
from datetime import UTC, datetime

import pytest

from pricecrate.cli import build_parser
from pricecrate.cli import run as run_command
from pricecrate.descriptions import parse_site_configs
from pricecrate.jobs.archive import merge_runs_into_archive
from pricecrate.jobs.master import master_across_redesigns, master_prices
from pricecrate.jobs.onboarding import add_site_to_archive
from pricecrate.sites import HYPERPURE_REDESIGN
from pricecrate.sources.table import Table
from tests.support import pages
from tests.support.compare import assert_rows_equal, collect_as_dicts, rows
from tests.support.model import Capture, PriceCollection
from tests.support.sheets import build_workbook
from tests.support.tables import (
    time_after_start,
    make_capture_row,
    listing,
    menu,
    run,
    terms,
    make_upload_row,
    write_dataset,
)

# A fictional retailer.
CORNER_SHOP_CONFIG = {
    "name": "CornerShop",
    "card": {"tag": "li", "inside": {"attribute": "id", "value": "hits"}},
    "fields": {
        "title": {"tag": "b", "text": "shown"},
        "price": {"read": "data-price"},
        "offer": {"tag": "em"},
    },
    "required": ["title", "price"],
    "defaults": {"offer": "none"},
    "card_limit": 3,
    "max_attempts": 2,
}
CORNER_SHOP_PAGE = (
    "<ul><li data-price=1><b>Menu</b></ul><ul id=hits><li data-price=7><b>Red  Onion</b><em>2 for 1</em>"
    "<li><b>Sold out</b><li data-price=9><b>Shallot</b><li data-price=5><b>Fourth</b></ul>"
)


def swap_redesigned_classes(page):
    """Return (page, markup version), mapping redesigned CSS classes to the old names the reference model parses."""
    if (
        page.site == "Hyperpure"
        and page.fetched
        and page.captured_at >= datetime(2024, 12, 15, tzinfo=UTC)
    ):
        html = page.html
        for old_class, new_class in HYPERPURE_REDESIGN.items():
            html = html.replace(old_class, "retired").replace(new_class, old_class)
        fields = {
            name: value
            for name, value in vars(page).items()
            if name not in ("root", "cards")
        }
        if (normalized_page := Capture(**fields | {"html": html})).cards:
            return normalized_page, 2
    return page, 1


def test_master_matches_reference_across_hyperpure_redesign(spark, data, tmp_path):
    versioned_pages = {
        page.capture_id: swap_redesigned_classes(page) for page in data.captures
    }
    collection = PriceCollection(page for page, _ in versioned_pages.values())
    master_df = master_across_redesigns(spark, data.folder, tmp_path)
    assert master_df.dtypes[-2:] == [
        ("capture_id", "string"),
        ("markup_version", "int"),
    ]
    assert_rows_equal(
        master_df.drop("capture_id", "markup_version"), data.master(collection)
    )
    for row in collect_as_dicts(master_df):
        page, version = versioned_pages[row["capture_id"]]
        assert (page.run_id, version) == (row["run_id"], row["markup_version"])
        if row["source"] == "Agmarknet":
            blocks = [
                card["cells"]
                for card in page.cards
                if card["name"] == row["agmarknet_commodity"]
            ]
            assert (
                next(filter(None, blocks))[4 * row["item_pos"] + 3]
                == row["agmarknet_modal"]
            )
        else:
            assert page is collection.winner(
                row["run_id"], row["source"], row["search_term"]
            )

    selected_run_sites = {
        (scrape_run.run_id, site)
        for scrape_run in data.finished_runs
        for site in scrape_run.selected_sites
    }
    failure_reasons = [
        (page.capture_id, page.reason)
        for page, _ in versioned_pages.values()
        if (page.run_id, page.site) in selected_run_sites
    ]
    quarantine_df = Table(spark, tmp_path / "failed_run_pages").read()
    assert_rows_equal(
        quarantine_df.select("capture_id", "reason"),
        [row for row in failure_reasons if row[1]],
    )


def test_version_selection_handles_overlaps_expiry_and_gaps(spark, tmp_path):
    def make_version(number, start_day, end_day, **overrides):
        bounds = {"valid_from": start_day, "valid_to": end_day}
        return {
            "number": number,
            **{
                name: day and time_after_start(days=day).isoformat()
                for name, day in bounds.items()
            },
            **overrides,
        }

    card_override = {"card": {"has_class": "tile"}}
    price_override = {"fields": {"price": {"tag": "i"}}}
    sites = parse_site_configs(
        [
            {
                "name": "JioMart",
                "versions": [
                    make_version(7, 5, None, **price_override),
                    make_version(1, None, 3),
                    make_version(2, 1, 4, **card_override),
                ],
            },
            {
                "name": "DMart",
                "versions": [
                    make_version(1, None, None),
                    make_version(2, 1, None, menu={"card": {"tag": "li"}}),
                ],
            },
            {
                "name": "Agmarknet",
                "versions": [
                    make_version(
                        3, 1, None, section={"tag": "table", "attribute": "title"}
                    )
                ],
            },
        ]
    )
    old_html = pages.render_jiomart_card("old <i>₹5</i>")
    new_html = pages.render_jiomart_card("new").replace(pages.JM_CARD, "tile")
    searches = {
        "too early": (time_after_start(days=1, microseconds=-1), new_html),
        "first moment": (time_after_start(days=1), new_html),
        "not rolled out": (time_after_start(days=2), old_html),
        "both": (time_after_start(days=2), old_html + new_html),
        "ended": (time_after_start(days=3), old_html),
        "gap": (time_after_start(days=4), old_html + new_html),
        "latest": (time_after_start(days=900), old_html),
    }
    captures = [
        make_capture_row("JioMart", term, html, captured_at=captured_at)
        for term, (captured_at, html) in searches.items()
    ] + [
        make_capture_row("DMart", "both", pages.render_dmart_card()),
        menu(
            "DMart",
            "both",
            pages.dmart_menu(("1 kg", "₹3")).replace(pages.DM_MENU, "x"),
            captured_at=time_after_start(days=1),
        ),
        make_capture_row(
            "Agmarknet",
            None,
            pages.section(pages.render_commodity("Kale", "abcd"), title="Veg"),
            captured_at=time_after_start(days=1),
        ),
    ]
    data = write_dataset(
        tmp_path / "in",
        captures=captures,
        scrape_runs=[run()],
        run_terms=terms(*searches),
    )
    master_df = master_across_redesigns(spark, data.folder, tmp_path, sites)
    text_expr = "concat(jiomart_title, jiomart_price, dmart_dropdown_options, agmarknet_commodity)"
    assert_rows_equal(
        master_df.selectExpr("search_term", "markup_version", text_expr),
        [
            ("first moment", 2, "new₹36.00"),
            ("not rolled out", 1, "old ₹5₹36.00"),
            ("both", 2, "new₹36.00"),
            ("latest", 7, "old ₹5₹5"),
            ("both", 1, "1 kg: ₹3"),
            ("N/A", 3, "Kale"),
        ],
    )
    assert_rows_equal(
        Table(spark, tmp_path / "failed_run_pages")
        .read()
        .select("search_term", "reason"),
        [("too early", "no_cards"), ("ended", "no_cards"), ("gap", "no_version")],
    )


@pytest.mark.parametrize(
    ("job", "figure", "expected"),
    [
        (
            "stream_master",
            "count_if(hyperpure_price != '' OR cornershop_price != '')",
            3,
        ),
        ("stream_site_failures", "sum(page_count - no_cards)", 2),
        ("backfill_master", "sum(row_count)", 3),
        (
            "deliver_run_workbooks",
            "count_if(output = 'Master' AND size(cells) = 29)",
            4,
        ),
        ("upload_to_master_workbook", "count(*)", 3),
        ("publish_checked_runs", "sum(published_rows)", 3),
        ("master_job_account", "max(rows_written)", 3),
        ("missing_requests", "count(*)", 0),
        ("expire_captures --keep-from 2025-06-01", "sum(archived_rows)", 3),
    ],
)
def test_other_jobs_support_redesigns_and_new_sites(
    spark, tmp_path, job, figure, expected
):
    html = pages.render_hyperpure_card().replace(pages.HP_CARD, "tile")
    selected_sites = ["Hyperpure", "CornerShop"]
    data = write_dataset(
        tmp_path / "in",
        captures=[
            make_capture_row("Hyperpure", "Onion", html),
            make_capture_row("CornerShop", "Onion", CORNER_SHOP_PAGE),
        ],
        scrape_runs=[run(1, selected_sites)],
        run_terms=terms("Onion"),
        term_workbooks=[
            make_upload_row(
                1, build_workbook(["Vegetables"], ["Onion"]), selected_sites
            )
        ],
    )
    redesign = {
        "number": 2,
        "valid_from": "2024-11-01",
        "renamed": {pages.HP_CARD: "tile"},
    }
    (tmp_path / "sites.json").write_text(
        json.dumps([{"name": "Hyperpure", "versions": [redesign]}, CORNER_SHOP_CONFIG])
    )
    command = f"{job} --data {data.folder} --sites {tmp_path}/sites.json"
    assert_rows_equal(
        run_command(spark, build_parser().parse_args(command.split())).selectExpr(
            figure
        ),
        [(expected,)],
    )


@pytest.mark.parametrize(
    ("description", "complaint"),
    [
        ({"name": "Dmart", "versions": []}, "card is missing"),
        ({"name": "DMart", "card_limt": 2}, "card_limt is unknown"),
        ({"name": "DMart", "versions": [{"number": 1}, {"number": 1}]}, "same number"),
        (
            {
                "name": "DMart",
                "versions": [{"number": 1, "fields": {"colour": {"tag": "b"}}}],
            },
            "fields of DMart",
        ),
        (
            {
                "name": "DMart",
                "versions": [
                    {"number": 1, "valid_from": "2025-01-01", "valid_to": "2025-01-01"}
                ],
            },
            "never",
        ),
        (CORNER_SHOP_CONFIG | {"required": ["weight"]}, "no field weight"),
        (CORNER_SHOP_CONFIG | {"name": "../up"}, "can't name"),
        (CORNER_SHOP_CONFIG | {"name": "master"}, "can't name"),
        (CORNER_SHOP_CONFIG | {"columns": {"DMart_Title": "title"}}, "can't name"),
        (CORNER_SHOP_CONFIG | {"fields": {"title": {"take": "last"}}}, "aren't among"),
    ],
)
def test_rejects_invalid_site_configs(description, complaint):
    with pytest.raises(ValueError, match=complaint):
        parse_site_configs([description])


@pytest.fixture
def corner_data(tmp_path):
    return write_dataset(
        tmp_path / "in",
        captures=[
            *[
                make_capture_row(
                    "CornerShop", "Onion", CORNER_SHOP_PAGE, run_id=run_id, attempt=2
                )
                for run_id in (1, 2, 3)
            ]
            * 2,
            make_capture_row("CornerShop", "Leek", CORNER_SHOP_PAGE, attempt=3),
            make_capture_row("DMart", "Onion", pages.render_dmart_card(), run_id=2),
        ],
        scrape_runs=[
            run(1, []),
            run(2, ["DMart", "CornerShop"], time_after_start(days=1)),
            run(3, stopped_at=time_after_start(days=9)),
        ],
        run_terms=terms("Onion", None, "Leek", "Onion")
        + terms("Onion", run_id=2)
        + terms("Onion", run_id=3),
        master_archive=[
            listing("Stored", None) | {"row_pos": 40},
            listing(None, "1", run_id=9) | {"row_pos": 0},
        ],
    )


def test_adds_site_to_archive_without_rewriting_existing_files(
    spark, tmp_path, corner_data
):
    sites = parse_site_configs([CORNER_SHOP_CONFIG])
    cards = [("Red Onion", "7", "2 for 1"), ("Shallot", "9", "none")]
    existing_rows = [
        (*vars(row).values(), "", "", "") for row in corner_data.table("master_archive")
    ]
    new_rows = [
        (
            run_id,
            row_pos,
            started_at,
            "Onion",
            *[""] * 4,
            "CornerShop",
            *[""] * 20,
            *card,
        )
        for run_id, started_at, indexed_cards in (
            (1, time_after_start(), enumerate(cards * 2, 41)),
            (2, time_after_start(days=1), enumerate(cards)),
        )
        for row_pos, card in indexed_cards
    ]
    for _ in range(2):
        assert_rows_equal(
            add_site_to_archive(spark, corner_data.folder, tmp_path, sites),
            existing_rows + new_rows,
        )
    archive = Table(spark, tmp_path / "master_archive")
    first_batch_df = spark.read.parquet(f"{archive.path}/rows/batch=1")
    assert len(first_batch_df.columns) == 29 and set(
        first_batch_df.inputFiles()
    ) <= set(archive.read().inputFiles())

    site_df = Table(spark, tmp_path / "cornershop").read()
    assert site_df.columns[4:] == [
        "search_term",
        "cornershop_title",
        "cornershop_price",
        "cornershop_offer",
        "source",
    ]
    assert_rows_equal(
        site_df.filter("run_id = 1").select("term_pos", "card_pos"),
        [(0, 0), (0, 2), (3, 0), (3, 2)],
    )

    merged_df = merge_runs_into_archive(spark, corner_data.folder, tmp_path)
    assert_rows_equal(
        merged_df.filter("site = 'DMart'").select("cornershop_title"), [("",)]
    )


def test_cli_adds_configured_site_to_existing_master(spark, tmp_path, corner_data):
    initial_tables = {
        "captures": [
            make_capture_row("DMart", "Leek", pages.render_dmart_card(), run_id=8)
        ],
        "scrape_runs": [run(8)],
    }
    master_prices(
        spark,
        write_dataset(
            tmp_path / "older", **initial_tables, run_terms=terms("Leek", run_id=8)
        ).folder,
        tmp_path,
    )
    (tmp_path / "sites.json").write_text(json.dumps([CORNER_SHOP_CONFIG]))
    command = f"master_prices --data {corner_data.folder} --out {tmp_path} --sites {tmp_path}/sites.json"
    master_df = run_command(spark, build_parser().parse_args(command.split()))
    assert sorted(rows(master_df.select("run_id", "source", "cornershop_price"))) == [
        (2, "CornerShop", "7"),
        (2, "CornerShop", "9"),
        (2, "DMart", ""),
        (8, "DMart", ""),
    ]
    default_sites_df = master_prices(spark, corner_data.folder, tmp_path)
    assert_rows_equal(
        default_sites_df.select("run_id", "cornershop_price"), [(2, ""), (8, "")]
    )
