"""Alerts for products whose price drops well below their trailing seven-day low."""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricecrate.analytics.history import get_price_observations
from pricecrate.analytics.listings import PRODUCT_KEY, get_priced_listings
from pricecrate.functions.times import DAY, WEEK, slot_offset, time_slot
from pricecrate.operators.incremental import DerivedTable
from pricecrate.session import resolve_output_folder
from pricecrate.streaming.feed import Feed, run_streaming_job

_PRODUCT_WEEK_KEY = ("week", *PRODUCT_KEY)


def select_record_lows(observations: DataFrame) -> DataFrame:
    """Keep only the observations that can affect an alert, each tagged with the ``week`` it can affect.

    An observation can raise an alert or be its week's running minimum only if it is cheaper than all earlier
    ones that day. It can be the minimum carried into the next week only if it is cheaper than all later ones
    that day. Additional rows can never make a pruned observation relevant again, so even a frequently
    scraped product contributes just a few rows per day.
    """
    day_window = Window.partitionBy(*PRODUCT_KEY, "day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    scraped_at = F.col("scraped_at")
    week = time_slot(F.col("scraped_at"), WEEK)
    is_below_earlier, is_below_later = (
        F.coalesce(
            F.col("price") < F.min("price").over(day_window.orderBy(order)), F.lit(True)
        )
        for order in (scraped_at, scraped_at.desc())
    )
    return (
        observations.withColumn("day", time_slot(scraped_at, DAY))
        .withColumn(
            "weeks",
            F.array(F.when(is_below_earlier, week), F.when(is_below_later, week + 1)),
        )
        .select(F.explode("weeks").alias("week"), *observations.columns)
        .filter(F.col("week").isNotNull())
    )


def price_drops(lows: DataFrame, ratio: Decimal) -> DataFrame:
    """Return the observations priced at most ``ratio`` times the lowest price of the preceding seven days.

    The lookback covers the current week up to the observation, plus the previous week from the same
    weekday and time onwards. Its minimum is therefore computed from two running minima, one forward
    and one backward, which avoids comparing each observation with every row in a sliding window.
    """
    scraped_at = F.col("scraped_at")
    price = F.col("price")
    is_current_week = F.col("week") == time_slot(scraped_at, WEEK)
    offset = slot_offset(scraped_at, WEEK)
    week_window = Window.partitionBy(*_PRODUCT_WEEK_KEY)
    week_low = F.least(
        F.min(F.when(is_current_week, price)).over(
            week_window.orderBy(offset).rangeBetween(Window.unboundedPreceding, -1)
        ),
        F.min(F.when(~is_current_week, price)).over(week_window.orderBy(offset.desc())),
    )
    drops = lows.withColumn("week_low", week_low).filter(
        is_current_week & (price <= F.col("week_low") * ratio)
    )
    return drops.groupBy(*_PRODUCT_WEEK_KEY, scraped_at).agg(
        F.min(price).alias("price"), F.min("week_low").alias("week_low")
    )


def stream_price_drop_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = Feed(),
    ratio: Decimal = Decimal("0.9"),
) -> DataFrame:
    """Maintain the valid alerts in ``price_drop_alerts``. Late-arriving rows can add, update or retract alerts."""
    if not 0 < ratio < 1:
        raise ValueError(f"a drop needs a ratio between 0 and 1, not {ratio}")
    path = f"{resolve_output_folder(spark, out_dir)}/price_drop_alerts"
    alerts_table = DerivedTable(
        spark,
        path,
        _PRODUCT_WEEK_KEY,
        partial(price_drops, ratio=ratio),
        buckets=feed.buckets,
    )

    def merge_batch(archive_rows: DataFrame) -> None:
        alerts_table.merge(
            select_record_lows(
                get_price_observations(get_priced_listings(archive_rows))
            )
        )

    run_streaming_job(
        spark, data_dir, "master_archive", feed, alerts_table.path, merge_batch
    )
    return alerts_table.read().drop("week")
