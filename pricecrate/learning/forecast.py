"""Forecast each commodity's wholesale price one week ahead."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricecrate.analytics.wholesale import read_valid_quotes
from pricecrate.functions.amounts import exact_mean
from pricecrate.functions.times import utc_week
from pricecrate.session import resolve_output_folder, staged
from pricecrate.sources.table import save

TEST_START_DATE = date(2024, 10, 7)

_FEATURE_COLUMNS = ("pull", "trend")
_RECENT_WEEKS = 4
_RIDGE_PENALTY = 0.25
# Weekly log price changes are clipped to this magnitude so that a bad quote can't skew the fit.
_MAX_PRICE_CHANGE = 0.5


def _clip_price_change(change: Column) -> Column:
    return F.least(
        F.greatest(change, F.lit(-_MAX_PRICE_CHANGE)), F.lit(_MAX_PRICE_CHANGE)
    )


def _with_lag_features(weekly_df: DataFrame) -> DataFrame:
    """Add features from earlier weeks only: the last price, its deviation from the rolling mean, and the trend."""
    window = Window.partitionBy("commodity").orderBy("week_start")
    lookback = window.rowsBetween(-_RECENT_WEEKS, -1)
    log_price = F.log("actual")
    last_price = F.lag("actual").over(window)
    features = {
        "last_known": last_price,
        "pull": _clip_price_change(F.avg(log_price).over(lookback) - F.log(last_price)),
        "trend": _clip_price_change(
            F.log(last_price) - F.first(log_price).over(lookback)
        ),
    }
    return weekly_df.withColumns(features).filter(F.col("last_known").isNotNull())


def _fit_weekly_weights(features_df: DataFrame) -> Column:
    """Map each week to the weights of a ridge regression of price change on the features, fitted on all earlier weeks.

    All commodities share the weights. A fit needs only the sums of cross products, which Spark aggregates to one
    row per calendar week; their running total gives the normal equations for every week.
    """
    target = F.when(
        F.col("actual").isNotNull(),
        _clip_price_change(F.log(F.col("actual") / F.col("last_known"))),
    )
    features = [F.col(name) for name in _FEATURE_COLUMNS]
    cross_products = F.array(
        *(
            F.array(*(F.zeroifnull(F.sum(a * b)) for b in (*features, target)))
            for a in features
        )
    )
    totals = _RIDGE_PENALTY * np.eye(len(features), len(features) + 1)
    map_entries = []
    for week_start, weekly_sums in sorted(
        features_df.groupBy("week_start").agg(cross_products).collect()
    ):
        map_entries += [
            F.lit(week_start),
            F.lit(np.linalg.solve(totals[:, :-1], totals[:, -1]).tolist()),
        ]
        totals += weekly_sums
    return F.create_map(*map_entries).cast("map<date, array<double>>")


def forecast_weeks(quotes_df: DataFrame) -> DataFrame:
    """Forecast each commodity's priced weeks except its first, plus the week after the latest in ``quotes_df``."""
    weekly_df = staged(
        quotes_df.groupBy(
            "commodity", utc_week(F.col("scraped_at")).alias("week_start")
        ).agg(exact_mean(F.col("modal_price")).alias("actual"))
    )
    max_week = weekly_df.agg(F.max("week_start")).first()[0]
    next_week_df = weekly_df.select(
        "commodity",
        F.lit(max_week and max_week + timedelta(weeks=1)).alias("week_start"),
    ).distinct()
    features_df = _with_lag_features(
        weekly_df.unionByName(next_week_df, allowMissingColumns=True)
    )
    predicted_change = sum(
        F.col(name) * F.col("weights")[i] for i, name in enumerate(_FEATURE_COLUMNS)
    )
    forecast = (
        F.col("last_known") * F.exp(_clip_price_change(predicted_change))
    ).alias("forecast")
    weighted_df = features_df.withColumn(
        "weights", _fit_weekly_weights(features_df)[F.col("week_start")]
    )
    return weighted_df.select(*weekly_df.columns, "last_known", forecast)


def forecast_market_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: date = TEST_START_DATE,
) -> DataFrame:
    """Forecast next week's wholesale prices and backtest on the weeks from ``test_from`` onward.

    ``forecast_quality`` compares the mean relative error with a naive baseline that repeats the last known price.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    actual = F.col("actual")
    is_output_week = actual.isNull() | (F.col("week_start") >= F.lit(test_from))
    forecasts_df = save(
        forecast_weeks(read_valid_quotes(spark, data_dir)).filter(is_output_week),
        f"{out_dir}/forecasts",
    )
    errors = (
        F.avg(F.abs(F.col(name) - actual) / actual).alias(f"{name}_error")
        for name in ("forecast", "last_known")
    )
    save(
        forecasts_df.agg(F.count(actual).alias("tested"), *errors),
        f"{out_dir}/forecast_quality",
    )
    return forecasts_df
