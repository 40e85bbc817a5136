"""Data quality monitoring for captured pages: markup drift, missing fields and stale results."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.functions.times import (
    MINUTE,
    WEEK,
    exceeds_duration,
    time_slot,
    utc_day,
)
from pricecrate.jobs.records import CARD_VALUES, card_value
from pricecrate.operators.ordered import with_previous_row
from pricecrate.plans.pages import (
    SEARCH_KEY,
    all_cards_layouts,
    limited_cards_layouts,
    is_allowed_attempt,
    is_ready,
    extract_page_classes,
    parse_pages,
)
from pricecrate.session import staged
from pricecrate.sites import (
    is_site_in,
    value_by_site,
    get_retailers,
    get_retailers_with_column,
)
from pricecrate.sources.inputs import read_sites, read_table


def card_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cards found, considered (within the site's limit), kept and dropped for each search."""
    sites = get_retailers(read_sites(spark, data_dir))
    attempts = read_table(spark, data_dir, "captures").filter(
        is_allowed_attempt(sites) & F.col("search_term").isNotNull()
    )
    counts = F.struct(
        "found",
        F.size("records").alias("considered"),
        value_by_site(
            sites, lambda site: F.size(F.filter("records", site.keeps))
        ).alias("kept"),
    )
    first_ready_counts = F.min_by(
        counts, F.when(is_ready(), F.struct("attempt", "capture_id"))
    )
    searches = (
        parse_pages(attempts, limited_cards_layouts(sites))
        .groupBy(*SEARCH_KEY)
        .agg(first_ready_counts.alias("counts"))
    )
    metric_names = ("found", "considered", "kept")
    metric_cols = (
        F.zeroifnull(F.col("counts")[name]).cast("bigint").alias(name)
        for name in metric_names
    )
    return searches.select(*SEARCH_KEY, *metric_cols).withColumn(
        "dropped", F.col("considered") - F.col("kept")
    )


def markup_class_drift(
    spark: SparkSession, data_dir: str, margin: timedelta = WEEK
) -> DataFrame:
    """Report when each site's CSS classes were first and last seen, to detect redesigns that break selectors.

    A class is flagged as ``appeared`` or ``vanished`` if it is absent for more than ``margin`` at the start
    or end, respectively, of the site's capture time range.
    """
    # Add an empty sentinel token to every page, so that its aggregate row covers all pages of the site.
    token_stats = staged(
        extract_page_classes(read_table(spark, data_dir, "captures"))
        .withColumn("class_token", F.explode(F.array_append("classes", "")))
        .groupBy("site", "class_token")
        .agg(
            F.count("*").alias("page_count"),
            F.min("captured_at").alias("first_seen"),
            F.max("captured_at").alias("last_seen"),
        )
    )
    site_ranges = token_stats.filter(F.col("class_token") == "").select(
        "site", "first_seen", "last_seen"
    )
    broadcast_site_ranges = F.broadcast(
        site_ranges.toDF("site", "first_page", "last_page")
    )
    return (
        token_stats.filter(F.col("class_token") != "")
        .join(broadcast_site_ranges, "site")
        .select(
            *token_stats.columns,
            exceeds_duration(margin, F.col("first_page"), F.col("first_seen")).alias(
                "appeared"
            ),
            exceeds_duration(margin, F.col("last_seen"), F.col("last_page")).alias(
                "vanished"
            ),
        )
    )


def _read_ready_retail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_pages(
        read_table(spark, data_dir, "captures"), all_cards_layouts(get_retailers())
    ).filter(is_ready())


def _extract_card_values(column_name: str) -> Column:
    return F.transform(
        "records", lambda card: card_value(card, column_name, get_retailers())
    )


def field_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily fill rate of each card field per retailer. A drop suggests a markup change.

    Pages are reduced to counts before the shuffle.
    """
    field_counts = [
        F.struct(
            F.lit(field).alias("field"),
            is_site_in(get_retailers_with_column(column_name)).alias("applies"),
            F.size(
                F.filter(
                    _extract_card_values(column_name), lambda value: value.isNull()
                )
            ).alias("absent"),
            F.size(
                F.filter(_extract_card_values(column_name), lambda value: value == "")
            ).alias("blank"),
        )
        for field, column_name in CARD_VALUES.items()
    ]
    capture_date = utc_day(F.col("captured_at")).alias("capture_date")
    return (
        _read_ready_retail_pages(spark, data_dir)
        .select(
            "capture_id",
            "site",
            capture_date,
            "found",
            F.array(*field_counts).alias("tallies"),
        )
        .distinct()
        .select("site", "capture_date", "found", F.inline_outer("tallies"))
        .filter("applies")
        .groupBy("site", "capture_date", "field")
        .agg(
            F.sum("found").alias("cards"),
            F.sum("absent").alias("absent"),
            F.sum("blank").alias("blank"),
        )
        .withColumn(
            "fill_rate",
            (F.col("cards") - F.col("absent") - F.col("blank")) / F.col("cards"),
        )
    )


def stale_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that were captured too early and still show the previous search's products under a new term.

    Each page is compared with the previous page of the same run and site, using a hash of its titles.
    """
    titles = _extract_card_values("title")
    titles_hash = F.when(
        F.size(F.array_compact(titles)) > 0, F.unhex(F.sha2(F.to_json(titles), 256))
    )
    pages = staged(
        _read_ready_retail_pages(spark, data_dir)
        .filter(F.col("search_term").isNotNull())
        .select(
            "capture_id",
            *SEARCH_KEY,
            "captured_at",
            "found",
            titles_hash.alias("titles"),
        )
        .distinct()
    )
    minute_bucket = time_slot(F.col("captured_at"), MINUTE)
    previous = F.col("previous")
    page_pairs = with_previous_row(
        pages,
        ["run_id", "site"],
        minute_bucket,
        ["captured_at", "capture_id"],
        ["search_term", "titles"],
    )
    stale_pages = page_pairs.filter(
        (F.col("titles") == previous["titles"])
        & (F.col("search_term") != previous["search_term"])
    )
    return stale_pages.select(
        "capture_id",
        *SEARCH_KEY,
        previous["capture_id"].alias("previous_capture_id"),
        previous["search_term"].alias("previous_term"),
        F.col("found").alias("card_count"),
    )
