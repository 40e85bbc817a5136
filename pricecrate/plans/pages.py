"""Parse captures into pages.

A capture is *fetched* if it has HTML and no error. A results page is *ready* if it was fetched and
contains at least one card or commodity row, under a markup version that was valid at capture time.

Redelivered captures are deduplicated after parsing, when the rows are narrow. Deduplicating first would
shuffle all the HTML to save only a small share of the work.
"""

import json
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecrate.functions.times import HOUR, exceeds_duration
from pricecrate.markup import Field, MarkerSpec, PageSpec, Selector, Spec
from pricecrate.operators.extraction import small_batches, with_records
from pricecrate.plans.versions import (
    VersionedSpec,
    Layouts,
    LayoutInterval,
    fingerprint_layouts,
    with_layouts,
)
from pricecrate.session import staged
from pricecrate.sites import (
    SITES,
    MarkupVersion,
    Site,
    is_site_in,
    value_by_site,
    get_retailers,
)

# Capture kinds: search results, an opened pack-size menu, and the page shown after setting the pincode.
RESULTS = "results"
OPTIONS = "options"
LOCATION = "location"
FETCH_ERROR = "fetch_error"
NO_CARDS = "no_cards"
NO_VERSION = "no_version"
# Pseudo-kind used in fingerprints for the rules that transform a site's parsed pages into rows.
RULES_KIND = "rules"

SEARCH_KEY = ("run_id", "site", "search_term")
# These identify the results page that a price row was extracted from.
LINEAGE_COLUMNS = ("capture_id", "markup_version")
PRICE_PAGE_COLUMNS = (
    *LINEAGE_COLUMNS,
    *SEARCH_KEY,
    "kind",
    "attempt",
    "card_pos",
    "pack_pos",
    "fetched",
    "found",
    "records",
)

_CLASS_LISTS_SPEC = PageSpec(
    {"class_lists": Field(Selector(attribute="class"), take="all", attribute="class")}
)


def is_fetched() -> Column:
    """Check whether a capture has HTML and no error."""
    return F.col("html").isNotNull() & F.col("error").isNull()


def is_late() -> Column:
    """Check whether a capture was delivered more than an hour after it was captured."""
    return exceeds_duration(HOUR, F.col("captured_at"), F.col("delivered_at"))


def is_ready() -> Column:
    """Check whether a parsed page is a non-empty results page."""
    return (F.col("kind") == RESULTS) & (F.col("found") > 0)


def is_allowed_attempt(sites: Sequence[Site]) -> Column:
    """Check whether a capture's attempt number is within its site's ``max_attempts``."""
    return F.col("attempt").between(
        1, value_by_site(sites, lambda site: site.max_attempts)
    )


def all_cards_layouts(sites: Sequence[Site]) -> Layouts:
    """Return layouts that extract every card on a results page."""
    return _build_layouts(sites, RESULTS, lambda _, version: version.results)


def limited_cards_layouts(sites: Sequence[Site]) -> Layouts:
    """Return layouts that extract cards up to each site's limit. Incomplete cards count toward the limit."""
    limited = _build_layouts(
        get_retailers(sites),
        RESULTS,
        lambda site, version: version.results._replace(limit=site.card_limit),
    )
    return all_cards_layouts(sites) | limited


def card_marker_layouts(sites: Sequence[Site]) -> Layouts:
    """Return layouts that only check whether a card exists, which is enough to tell if a page is ready."""
    markers = _build_layouts(
        get_retailers(sites),
        RESULTS,
        lambda _, version: MarkerSpec(version.results.selector),
    )
    return all_cards_layouts(sites) | markers


def menu_layouts(sites: Sequence[Site]) -> Layouts:
    """Return layouts that extract the items of pack-size menus."""
    return _build_layouts(
        [site for site in sites if site.menu],
        OPTIONS,
        lambda _, version: version.menu_items,
    )


def price_layouts(sites: Sequence[Site]) -> Layouts:
    """Return layouts that extract everything needed to build the site tables."""
    return limited_cards_layouts(sites) | menu_layouts(sites)


def site_fingerprint(site: Site) -> list[LayoutInterval]:
    """Return a comparable fingerprint of a site's parsing layouts over time and its row-building rules.

    ``max_attempts`` is included in both, since later attempts are not parsed at all. Derived values are
    fingerprinted by name only.
    """
    layout_intervals = fingerprint_layouts(price_layouts([site]))
    value_rules = (
        list(site.columns.items()),
        sorted(site.derived),
        sorted(site.aliases.items()),
    )
    card_rules = (
        sorted(site.required),
        sorted(site.defaults.items()),
        site.drop_hidden,
        site.menu and site.menu.on_broken,
    )
    rules = LayoutInterval(
        site.name,
        RULES_KIND,
        0,
        1,
        json.dumps([value_rules, card_rules, site.max_attempts]),
    )
    return [
        rules,
        *(
            interval._replace(digest=f"{interval.digest}/{site.max_attempts}")
            for interval in layout_intervals
        ),
    ]


def _build_layouts(
    sites: Sequence[Site], kind: str, get_spec: Callable[[Site, MarkupVersion], Spec]
) -> Layouts:
    def build_versioned_spec(site: Site, version: MarkupVersion) -> VersionedSpec:
        return VersionedSpec(
            get_spec(site, version),
            version.number,
            version.valid_from,
            version.valid_to,
        )

    return {
        (site.name, kind): [
            build_versioned_spec(site, version) for version in site.markups
        ]
        for site in sites
    }


def parse_pages(captures: DataFrame, layouts: Layouts) -> DataFrame:
    """Parse the captures that have a layout for their site and kind, in a single scan.

    Adds ``fetched``, ``markup_version``, ``found``, ``records`` and a failure ``reason`` for results pages that
    are not ready. Only those failed pages keep their ``html``.
    """
    return _parse_captures(captures.filter(_has_layout(layouts)), layouts)


def _has_layout(layouts: Layouts) -> Column:
    sites_by_kind = {
        kind: [site for site, layout_kind in layouts if layout_kind == kind]
        for _, kind in layouts
    }
    return reduce(
        or_,
        (
            (F.col("kind") == kind) & F.col("site").isin(sites)
            for kind, sites in sites_by_kind.items()
        ),
    )


def _parse_captures(captures: DataFrame, layouts: Layouts) -> DataFrame:
    kind = F.col("kind")
    fetched = F.col("fetched")
    layout = F.col("layout")
    captures_with_layout, specs = with_layouts(
        captures.withColumn("fetched", is_fetched()), layouts
    )
    parsed = with_records(
        captures_with_layout, F.when(fetched, F.col("html")), layout, specs
    )

    is_failed = (kind == RESULTS) & (F.col("found") == 0)
    reason = (
        F.when(~fetched, FETCH_ERROR)
        .when(layout.isNull(), NO_VERSION)
        .otherwise(NO_CARDS)
    )
    return parsed.withColumns(
        {"reason": F.when(is_failed, reason), "html": F.when(is_failed, F.col("html"))}
    ).drop("layout")


def parse_price_pages(
    captures: DataFrame, sites: Sequence[Site] = SITES, also: Sequence[Column] = ()
) -> DataFrame:
    """Parse the pages needed for the site tables, dropping the HTML and adding the extra columns in ``also``."""
    valid_captures = captures.filter(is_allowed_attempt(sites) & is_fetched())
    return parse_pages(valid_captures, price_layouts(sites)).select(
        *PRICE_PAGE_COLUMNS, *also
    )


def parse_visited_pages(
    captures: DataFrame, sites: Sequence[Site] = SITES
) -> DataFrame:
    """Like ``parse_price_pages``, but add ``captured_at`` and keep all other captures of ``sites`` in the same scan.

    The other captures only record that a site was visited. They are not parsed and are marked as not fetched.
    """
    layouts = price_layouts(sites)
    html = F.when(is_allowed_attempt(sites) & _has_layout(layouts), F.col("html"))
    parsed = _parse_captures(
        captures.filter(is_site_in(sites)).withColumn("html", html), layouts
    )
    return parsed.select(*PRICE_PAGE_COLUMNS, "captured_at")


def stage_pages(pages: DataFrame) -> DataFrame:
    """Materialize ``pages`` into a staged table, running the parse eagerly with ``small_batches``."""
    with small_batches(pages.sparkSession):
        return staged(pages)


def select_latest_parse(pages: DataFrame, num_parses: int) -> DataFrame:
    """Keep the latest parse of each capture. The ``reading`` column numbers the parses from 1 to ``num_parses``."""
    if num_parses == 1:
        return pages
    latest = F.max("reading").over(Window.partitionBy("site", "kind", "capture_id"))
    return (
        pages.withColumn("latest", latest)
        .filter(F.col("reading") == F.col("latest"))
        .drop("latest")
    )


def extract_page_classes(
    captures: DataFrame,
    sites: Sequence[Site] = SITES,
    kinds: Sequence[str] = (RESULTS,),
) -> DataFrame:
    """Return one row per fetched page of the given ``kinds``, with the distinct CSS ``classes`` of its elements."""
    layouts = {(site.name, kind): _CLASS_LISTS_SPEC for site in sites for kind in kinds}
    pages = parse_pages(captures.filter(is_fetched()), layouts)
    class_text = F.concat_ws(" ", F.array_distinct(F.get("records", 0)["class_lists"]))
    deduplicated = pages.select(
        "capture_id", "site", "kind", "captured_at", class_text.alias("classes")
    ).distinct()
    return deduplicated.withColumn(
        "classes", F.array_except(F.split("classes", " "), F.lit([""]))
    )


def failed_pages(pages: DataFrame) -> DataFrame:
    """Return the distinct results pages that are not ready, with their failure reason and full HTML."""
    failed = pages.filter(F.col("reason").isNotNull())
    return failed.select(
        "capture_id", *SEARCH_KEY, "attempt", "reason", "error", "html"
    ).distinct()
