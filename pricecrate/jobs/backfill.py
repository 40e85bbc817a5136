"""Resumable day-by-day backfill of the master table for all stored runs."""

from collections.abc import Callable, Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.functions.times import utc_day
from pricecrate.operators.joins import bloom_filter_by_runs
from pricecrate.plans.master import (
    filter_finished_runs,
    build_finished_price_rows,
    build_master_table,
)
from pricecrate.session import resolve_output_folder, staged
from pricecrate.sites import SITES, Site
from pricecrate.sources.filesystem import Folder
from pricecrate.sources.inputs import read_scrape_inputs
from pricecrate.sources.table import Table

DAYS_PER_STEP = 28


class Backfill:
    """Builds a master table partitioned by run start date, with a completion marker for each finished day.

    A day's marker is written only after its rows, and each write overwrites the day's partition.
    An interruption between the two therefore reprocesses that day, but never loses or duplicates rows.
    """

    def __init__(
        self,
        captures: DataFrame,
        terms: DataFrame,
        runs: DataFrame,
        out_dir: str,
        sites: Sequence[Site] = SITES,
    ):
        self._spark = runs.sparkSession
        self._captures = captures
        self._terms = terms
        self._sites = sites
        self._runs = filter_finished_runs(runs).withColumn(
            "run_date", utc_day(F.col("started_at"))
        )
        self._folder = Folder(self._spark, out_dir)
        self.master = Table(
            self._spark, f"{out_dir}/master_by_day", partition_by=["run_date"]
        )

    def finished_days(self) -> list[date]:
        """Return the days that have a completion marker in the ``finished_days`` directory."""
        return [
            date.fromisoformat(f"{yyyymmdd:08d}")
            for yyyymmdd in self._folder.numbers("finished_days", r"(\d+)")
        ]

    def open_days(self) -> list[date]:
        """Return the pending days in order. There is at most one row per date, so collecting them is safe."""
        days = {
            row.run_date for row in self._runs.select("run_date").distinct().collect()
        }
        return sorted(days.difference(self.finished_days()))

    def run(
        self,
        days_per_step: int = DAYS_PER_STEP,
        stop: Callable[[int], bool] = lambda days_left: False,
    ) -> bool:
        """Write each pending day and mark it as finished. Return whether all days were completed.

        Args:
            days_per_step: Number of days whose pages are parsed in one scan of the captures.
            stop: Called before each day is written, with the number of days remaining after it. Return true to stop.
        """
        pending_days = self.open_days()
        if not pending_days and not self.master.exists():
            self.master.overwrite(self._rows_of([]))
        for batch_days in batched(pending_days, days_per_step):
            batch_df = self._rows_of(batch_days)
            for day in batch_days:
                if stop(len(pending_days) - 1 - pending_days.index(day)):
                    return False
                partition_key_df = self._spark.range(1, numPartitions=1).select(
                    F.lit(day).alias("run_date")
                )
                self.master.replace(
                    batch_df.filter(F.col("run_date") == day), partition_key_df
                )
                self.mark_finished(day)
        return True

    def mark_finished(self, day: date) -> None:
        """Write the completion marker for ``day``."""
        self._folder.write_text(f"finished_days/{day.isoformat().replace('-', '')}", "")

    def summary(self) -> DataFrame:
        """Return the run count and the actual stored row count for each finished day."""
        run_counts_df = (
            self._runs_of(self.finished_days())
            .groupBy("run_date")
            .agg(F.count("*").alias("run_count"))
        )
        row_counts_df = (
            self.master.read().groupBy("run_date").agg(F.count("*").alias("row_count"))
        )
        return run_counts_df.join(row_counts_df, "run_date", "left").fillna(
            {"row_count": 0}
        )

    def _runs_of(self, days: Sequence[date]) -> DataFrame:
        return self._runs.filter(F.col("run_date").isin(*days))

    def _rows_of(self, days: Sequence[date]) -> DataFrame:
        runs = self._runs_of(days)
        prices_df = build_finished_price_rows(
            bloom_filter_by_runs(self._captures, runs), self._terms, runs, self._sites
        )
        return staged(
            build_master_table(
                prices_df.hint("rebalance", "run_date"), self._sites, ["run_date"]
            ),
            ["run_date"],
        )


def backfill_master(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days_per_step: int = DAYS_PER_STEP,
    sites: Sequence[Site] = SITES,
) -> DataFrame:
    """Backfill the days missing from ``out_dir``, and report run and stored row counts per day."""
    backfill = Backfill(
        *read_scrape_inputs(spark, data_dir),
        resolve_output_folder(spark, out_dir),
        sites,
    )
    backfill.run(days_per_step)
    return backfill.summary()


def restartable_master_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days_per_step: int = DAYS_PER_STEP,
) -> DataFrame:
    """Simulate a backfill restart: stop before the last day is written, then resume."""
    out_dir = resolve_output_folder(spark, out_dir)
    Backfill(*read_scrape_inputs(spark, data_dir), out_dir).run(
        days_per_step, stop=lambda days_left: days_left == 0
    )
    return backfill_master(spark, data_dir, out_dir, days_per_step)
