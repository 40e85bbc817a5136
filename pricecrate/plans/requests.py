"""Plan the search requests for each run and determine their outcomes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecrate.operators.joins import lookup
from pricecrate.operators.ordered import with_row_number, position_block
from pricecrate.plans.market import BLOCK_ORDER, CELLS_PER_VARIETY, is_commodity_block
from pricecrate.plans.pages import (
    FETCH_ERROR,
    NO_CARDS,
    RESULTS,
    SEARCH_KEY,
    is_allowed_attempt,
)
from pricecrate.sites import (
    SITES,
    Site,
    get_markets,
    is_site_in,
    value_by_site,
    get_retailers,
)

# Sentinel ``term_pos`` for market requests, which have no search term.
NO_TERM_POS = -1
CARD_COUNT_COLUMNS = ("found", "kept", "dropped")


def selected_site_names(sites: Sequence[Site]) -> Column:
    """Return the distinct names of ``sites`` that appear in the row's ``selected_sites``."""
    return F.array_intersect(
        F.lit([site.name for site in sites]).cast("array<string>"), "selected_sites"
    )


def plan_requests(
    jobs: DataFrame,
    terms: DataFrame,
    sites: Sequence[Site] = SITES,
    key: str = "run_id",
) -> DataFrame:
    """Build one request per job, term and selected retailer, plus one with no term per selected market.

    A job is a run or an upload. ``jobs`` must contain the job's ``key``, the ``run_id`` that supplies its
    pages, and ``selected_sites``. Other columns are passed through to avoid a later join against the much
    larger set of price rows. Blank terms are skipped; duplicate terms produce duplicate requests.
    """
    job_columns = [name for name in jobs.columns if name != "selected_sites"]
    valid_terms = terms.filter(F.col("search_term").isNotNull()).select(
        key, "term_pos", "search_term"
    )
    retail_requests = valid_terms.join(jobs, key).select(
        *job_columns,
        F.explode(selected_site_names(get_retailers(sites))).alias("site"),
        "term_pos",
        "search_term",
    )
    market_requests = jobs.select(
        *job_columns,
        F.explode(selected_site_names(get_markets(sites))).alias("site"),
        F.lit(NO_TERM_POS).alias("term_pos"),
    )
    return retail_requests.unionByName(market_requests, allowMissingColumns=True)


def with_visit_order(
    df: DataFrame, output_col: str, sites: Sequence[Site] = SITES, key: str = "run_id"
) -> DataFrame:
    """Add a zero-based row number per job, ordered by site, term and, where present, card and pack."""
    rank = value_by_site(sites, lambda site: site.rank).alias("rank")
    position_cols = [
        name for name in ("term_pos", "card_pos", "item_pos") if name in df.columns
    ]
    return with_row_number(
        df,
        [key],
        F.struct(rank, position_block("term_pos")),
        [rank, *position_cols],
        output_col,
    )


def aggregate_search_outcomes(
    pages: DataFrame, sites: Sequence[Site] = SITES
) -> DataFrame:
    """Aggregate the allowed attempts of each search in a single pass over the parsed results pages.

    Returns ``last_attempt``, whether any attempt was ``fetched`` or ``ready``, and whether the search was
    ``answered`` (produced price rows). Market requests have a null term and are answered if any commodity
    is, so their pages are aggregated per commodity first. Also returns the number of cards ``found`` on
    the first ready page, and how many of those within the card limit were ``kept`` and ``dropped``.
    """
    is_market = is_site_in(get_markets(sites))
    block = F.col("block")
    # Count retailer cards before the explode, so the full records array isn't copied onto every commodity row.
    kept_count = value_by_site(
        get_retailers(sites), lambda site: F.size(F.filter("records", site.keeps))
    ).cast("int")
    result_pages = pages.filter((F.col("kind") == RESULTS) & is_allowed_attempt(sites))
    blocks = F.posexplode_outer(F.when(is_market, F.col("records"))).alias(
        "row_pos", "block"
    )
    attempts = result_pages.withColumns(
        {"kept": kept_count, "considered": F.size("records")}
    ).select("*", blocks)

    def has_price_rows(site: Site) -> Column:
        if site.is_retailer:
            return F.col("kept") > 0
        return is_commodity_block(block) & (F.size(block["cells"]) >= CELLS_PER_VARIETY)

    ready = F.col("found") > 0
    commodity = value_by_site(
        get_markets(sites), lambda _: F.when(is_commodity_block(block), block["label"])
    ).cast("string")
    grouped = attempts.groupBy(
        "run_id",
        "site",
        F.when(~is_market, F.col("search_term")).alias("search_term"),
        commodity,
    )

    def first_ready_value(value: Column) -> Column:
        return F.min_by(value, F.when(ready, F.struct(*BLOCK_ORDER)))

    card_counts = F.struct(
        "found", "kept", (F.col("considered") - F.col("kept")).alias("dropped")
    )
    partial_outcomes = grouped.agg(
        F.max("attempt").alias("last_attempt"),
        F.max("fetched").alias("fetched"),
        F.max(ready).alias("ready"),
        first_ready_value(value_by_site(sites, has_price_rows))
        .eqNullSafe(True)
        .alias("answered"),
        *(
            first_ready_value(F.when(~is_market, card_counts))[metric].alias(metric)
            for metric in CARD_COUNT_COLUMNS
        ),
    )
    metrics = ("last_attempt", "fetched", "ready", "answered", *CARD_COUNT_COLUMNS)
    return partial_outcomes.groupBy(*SEARCH_KEY).agg(
        *(F.max(metric).alias(metric) for metric in metrics)
    )


def with_outcomes(
    requests: DataFrame, pages: DataFrame, sites: Sequence[Site] = SITES
) -> DataFrame:
    """Add each request's outcome and a failure ``reason``, which is null if the request produced price rows."""
    reason = (
        F.when(F.col("last_attempt").isNull(), "not_captured")
        .when(~F.col("fetched"), FETCH_ERROR)
        .when(~F.col("ready"), NO_CARDS)
        .when(~F.col("answered"), "incomplete")
    )
    joined = lookup(
        requests, aggregate_search_outcomes(pages, sites), SEARCH_KEY, "left"
    )
    return joined.withColumn("reason", reason).fillna(0, CARD_COUNT_COLUMNS)
