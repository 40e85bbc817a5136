"""The master job, instrumented with metrics that are collected while its tables are written."""

import time
from collections.abc import Mapping, Sequence
from decimal import ROUND_UP, Decimal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricecrate.jobs.outputs import RunOutputs
from pricecrate.layout import MASTER
from pricecrate.plans.master import filter_finished_runs
from pricecrate.plans.requests import CARD_COUNT_COLUMNS, plan_requests, with_outcomes
from pricecrate.session import run_in_parallel
from pricecrate.sites import SITES, Site
from pricecrate.sources.inputs import read_scrape_inputs, read_sites
from pricecrate.sources.table import Table, save

_LEDGER_COLUMNS = (
    "run_id",
    "site",
    "term_pos",
    "search_term",
    "reason",
    *CARD_COUNT_COLUMNS,
)


class SiteMetricsObserver:
    """Collects per-site sums of ``metrics`` during a write, using a Spark ``Observation``.

    Only observe a DataFrame immediately before it is written. Spark counts each task of the final stage once,
    regardless of retries, but tasks of an earlier stage are counted again if their output is lost and recomputed.
    """

    def __init__(
        self,
        sites: Sequence[Site],
        metrics: Mapping[str, Column],
        site_column: str = "site",
    ):
        self._observation = Observation()
        self._figures = list(metrics)
        self._sums = [
            F.sum(F.when(F.col(site_column) == site.name, metric.cast("bigint"))).alias(
                f"{site.name} {name}"
            )
            for site in sites
            for name, metric in metrics.items()
        ]

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach the observation to ``df``. Metrics are collected by the first action on the result."""
        return df.observe(self._observation, *self._sums)

    def of(self, site: Site) -> dict[str, int]:
        """Return the metrics for one site, blocking until the observed action completes."""
        observed_metrics = self._observation.get
        return {
            name: observed_metrics[f"{site.name} {name}"] or 0 for name in self._figures
        }


def master_job_account(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sites: Sequence[Site] = SITES,
) -> DataFrame:
    """Build the master table and report request, card and output row counts per site.

    Writes the ``master_prices`` tables, ``request_ledger`` with the outcome and card counts of every request, and
    ``job_account``, which is also returned. Its ``Master`` row holds the totals and the seconds elapsed until the
    tables were written. The pages are parsed once for all outputs, and no table is read back to be counted.
    """
    start_time = time.monotonic()
    captures, terms, runs = read_scrape_inputs(spark, data_dir)
    sites, runs = read_sites(spark, data_dir, sites), filter_finished_runs(runs)
    outputs = RunOutputs(spark, out_dir, sites)
    pages = outputs.parse(captures, runs)

    request_metrics = {"requests": F.lit(1), "missed": F.col("reason").isNotNull()}
    request_observer = SiteMetricsObserver(
        sites, request_metrics | {name: F.col(name) for name in CARD_COUNT_COLUMNS}
    )
    write_observer = SiteMetricsObserver(
        sites, {"rows_written": F.lit(1)}, site_column="source"
    )
    ledger_df = with_outcomes(plan_requests(runs, terms, sites), pages, sites).select(
        *_LEDGER_COLUMNS
    )
    ledger_table = Table(spark, f"{outputs.folder}/request_ledger")
    run_in_parallel(
        spark,
        lambda: outputs.store(pages, terms, runs, watch_master=write_observer.watch),
        lambda: ledger_table.replace(
            request_observer.watch(ledger_df), runs.select("run_id")
        ),
    )
    elapsed_seconds = Decimal(time.monotonic() - start_time).quantize(
        Decimal("0.01"), ROUND_UP
    )

    metrics_by_site = {
        site.name: request_observer.of(site) | write_observer.of(site) for site in sites
    }
    return save(
        _build_run_summary(spark, metrics_by_site, elapsed_seconds),
        f"{outputs.folder}/job_account",
    )


def _build_run_summary(
    spark: SparkSession,
    metrics_by_site: Mapping[str, Mapping[str, int]],
    elapsed_seconds: Decimal,
) -> DataFrame:
    def build_row(
        output: str, metrics: Mapping[str, int], seconds: Decimal | None = None
    ) -> Column:
        metric_cols = (
            F.lit(value).cast("bigint").alias(name) for name, value in metrics.items()
        )
        return F.struct(
            F.lit(output).alias("output"),
            *metric_cols,
            F.lit(seconds).cast("decimal(18,2)").alias("seconds"),
        )

    totals = {
        name: sum(site_metrics[name] for site_metrics in metrics_by_site.values())
        for name in next(iter(metrics_by_site.values()))
    }
    rows = [
        *(build_row(*item) for item in metrics_by_site.items()),
        build_row(MASTER, totals, elapsed_seconds),
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))
