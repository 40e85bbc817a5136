"""Tests for incremental updates to the stored price periods."""

from decimal import Decimal
from random import Random

from pricecrate.analytics.history import price_periods
from pricecrate.analytics.periods import PriceHistory, periods
from pricecrate.operators.incremental import FactLog
from pricecrate.operators.ordered import first_per_key
from pricecrate.sources.table import Table
from pricecrate.statements import load_statement
from tests.support.compare import assert_rows_equal
from tests.support.tables import time_after_start, listing, write_dataset


def test_incremental_periods_match_full_recompute_after_each_batch(spark, tmp_path):
    rng, all_rows = Random(4), []
    day_ranges = [
        range(0, 300, 3),
        range(90, 130),
        range(280, 340),
        range(-40, 5),
        range(0, 340, 30),
    ]
    for batch_id, days in enumerate(day_ranges):
        batch = [
            listing(
                f"Onion {product}",
                str(rng.choice([9] * product + [7, 8])),
                scraped_at=time_after_start(days=day),
            )
            for product in range(40)
            for day in rng.sample(days, rng.randrange(12))
        ]
        all_rows += batch
        data = write_dataset(tmp_path / str(batch_id), master_archive=batch)
        expected = (
            write_dataset(tmp_path / "all", master_archive=all_rows)
            .sql(load_statement("price_periods"))
            .to_pylist()
        )
        assert_rows_equal(
            price_periods(spark, data.folder, tmp_path, batches=1, buckets=2), expected
        )


def test_merge_prunes_partitions_and_rewrites_only_adjacent_periods(spark, tmp_path):
    def make_observations(prices):
        rows = [
            ("DMart", f"Onion {n}", "", time_after_start(days=day), Decimal(price))
            for n in range(50)
            for day, price in prices
        ]
        schema = "site string, title string, pack string, scraped_at timestamp, price decimal"
        return spark.createDataFrame(rows, schema)

    history = PriceHistory(spark, f"{tmp_path}/periods", buckets=2)
    constant_prices = [(day, 9) for day in range(20, 700, 10)]
    history.merge(
        make_observations(
            [(0, 1), (10, 2), *constant_prices, (700, 3), (710, 4), (720, 5)]
        )
    )

    # Corrupt every file outside the new batch's four-week partition so that reading one fails the test.
    block = int(time_after_start(days=355).timestamp()) // (28 * 86_400)
    other_files = [
        file
        for file in tmp_path.glob("periods_facts/**/*.parquet")
        if f"block={block}" not in file.parts
    ]
    for file in other_files:
        file.write_bytes(b"unreadable")
    history.merge(make_observations([(355, 8)]))

    expected = [(20, 355, 9, 34), (355, 360, 8, 1), (360, 700, 9, 34), (700, 710, 3, 1)]
    written_df = (
        Table(spark, tmp_path / "periods")
        .last_batch()
        .select("valid_from", "valid_to", "price", "observations")
    )
    assert_rows_equal(
        written_df,
        [
            (time_after_start(days=start), time_after_start(days=end), *rest)
            for start, end, *rest in expected
        ]
        * 50,
    )
    assert len(other_files) > 40 and history.read().count() == 8 * 50


def test_deduplicates_timestamps_without_extra_shuffle(spark, capsys):
    rows = [
        ("DMart", "Onion", "", time_after_start(days=day), None, price, 1)
        for day, price in [(0, 9), (0, 7), (0, None), (1, 7)]
    ]
    validity_schema = "valid_from timestamp, valid_to timestamp"
    schema = f"site string, title string, pack string, {validity_schema}, price long, observations long"
    periods_df = periods(spark.createDataFrame(rows, schema))
    periods_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert_rows_equal(
        periods_df.select("valid_from", "price", "observations"),
        [(time_after_start(), 7, 2)],
    )


def test_first_batch_skips_self_join(spark, tmp_path, capsys):
    log = FactLog(spark, f"{tmp_path}/log", ["id"], buckets=2)
    log.append(spark.range(5))
    log.around_last_batch().facts.explain()
    assert "Join" not in capsys.readouterr().out


def test_merge_handles_null_keys_null_timestamps_and_replayed_batch(spark, tmp_path):
    history = PriceHistory(spark, f"{tmp_path}/periods")
    first_batch = [
        (time_after_start(), 9),
        (time_after_start(), 9),
        (time_after_start(days=2), 9),
        (None, 1),
    ]
    late_batch = [
        (time_after_start(days=1), 8),
        (time_after_start(days=2), 8),
        (None, 2),
    ]
    schema = (
        "site string, title string, pack string, scraped_at timestamp, price decimal"
    )
    for batch in (first_batch, late_batch, late_batch):
        history.merge(
            spark.createDataFrame(
                [
                    ("DMart", None, None, scraped_at, Decimal(price))
                    for scraped_at, price in batch
                ],
                schema,
            )
        )
    expected = [
        (time_after_start(), time_after_start(days=1), 9, 1),
        (time_after_start(days=1), None, 8, 2),
    ]
    assert_rows_equal(
        history.read(), [("DMart", None, None, *period) for period in expected]
    )


def test_next_period_lookup_groups_only_later_periods(spark, tmp_path, monkeypatch):
    input_dfs = []

    def first_per_key_spy(df, *args):
        input_dfs.append(df)
        return first_per_key(df, *args)

    monkeypatch.setattr("pricecrate.analytics.periods.first_per_key", first_per_key_spy)
    # Synthetic prices covering a null title, a duplicate row and a product whose only late row has a null timestamp.
    first_batch = [
        ("", time_after_start(), 5),
        *(
            (None, time_after_start(days=day), price)
            for day, price in [(0, 1), (2, 2), (100, 3), (200, 4)]
        ),
    ]
    late_batch = [
        ("", None, 6),
        (None, time_after_start(days=1), 2),
        (None, time_after_start(days=1), 2),
    ]
    history = PriceHistory(spark, f"{tmp_path}/periods")
    schema = (
        "site string, title string, pack string, scraped_at timestamp, price decimal"
    )
    for batch in (first_batch, late_batch):
        rows = [
            ("DMart", title, None, scraped_at, Decimal(price))
            for title, scraped_at, price in batch
        ]
        history.merge(spark.createDataFrame(rows, schema))

    expected = [
        ("", time_after_start(), None, 5, 1),
        (None, time_after_start(), time_after_start(days=1), 1, 1),
        (None, time_after_start(days=1), time_after_start(days=100), 2, 2),
        (None, time_after_start(days=100), time_after_start(days=200), 3, 1),
        (None, time_after_start(days=200), None, 4, 1),
    ]
    assert_rows_equal(history.read().drop("site", "pack"), expected)
    assert_rows_equal(
        input_dfs[0].filter("title IS NULL").select("valid_from"),
        [(time_after_start(days=100),), (time_after_start(days=200),)],
    )
