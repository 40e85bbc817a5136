"""Test shuffle behavior and edge cases for the historical medians used to validate new prices."""

from datetime import timedelta

from pricecrate.jobs.publishing import usual_prices
from pricecrate.operators import medians
from pricecrate.sources.inputs import read_table
from tests.support.compare import assert_rows_equal
from tests.support.tables import time_after_start, listing, write_dataset


def test_counts_are_summed_and_ranked_in_one_shuffle(spark, capsys):
    input_rows = [
        ("a", 1, 2),
        ("a", 1, 2),
        ("a", 5, 3),
        ("a", 5, -3),
        ("a", 9, 4),
        ("b", 1, -1),
        (None, 2, 1),
        (None, 3, 1),
    ]
    medians_df = medians.median_from_counts(
        spark.createDataFrame(input_rows, "key string, value long, count long"),
        ["key"],
        "value",
    )
    medians_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_rows_equal(medians_df, [("a", 5.0, 8), (None, 2.5, 2)])


def test_rows_join_only_values_in_trailing_window(spark, monkeypatch):
    staged_dfs, original_staged = [], medians.staged
    monkeypatch.setattr(
        medians,
        "staged",
        lambda df: staged_dfs.append(original_staged(df)) or staged_dfs[-1],
    )
    event_rows = [
        *((None, time_after_start(days=day), day, 1) for day in range(30)),
        (None, None, 99, 1),
    ]
    events_df = spark.createDataFrame(
        event_rows, "key string, time timestamp, value long, count long"
    )
    queries_df = spark.createDataFrame(
        [(None, time_after_start(days=15)), (None, None)], "key string, time timestamp"
    )
    counts_df = medians.trailing_value_counts(
        queries_df, events_df, ["key"], "time", "value", timedelta(days=10)
    )
    assert_rows_equal(
        counts_df.select("value", "count"), [(day, 1) for day in range(5, 15)]
    )
    assert staged_dfs[0].filter("_change IS NULL").count() == 10


def test_historical_median_excludes_rows_from_same_run(spark, tmp_path):
    same_run_rows = [
        listing(title, "1", run_id=1, scraped_at=time_after_start(days=-2))
        for title in ("Onion", "Leek", None)
    ]
    other_run_rows = [
        listing(title, "20", run_id=2, scraped_at=time_after_start(days=-3))
        for title in ("Onion", "Leek")
    ]
    archive_df = read_table(
        spark,
        write_dataset(
            tmp_path, master_archive=same_run_rows * 2 + other_run_rows
        ).folder,
        "master_archive",
    )
    schema = "run_id long, site string, title string, pack string, scraped_at timestamp"
    new_listings_df = spark.createDataFrame(
        [(1, "Hyperpure", "Onion", "", time_after_start())] * 2, schema
    )
    assert_rows_equal(
        usual_prices(new_listings_df, archive_df, timedelta(days=30)),
        [(1, "Hyperpure", "Onion", "", 20)],
    )
