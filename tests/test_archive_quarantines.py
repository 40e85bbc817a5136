"""Test that archive rows with invalid numeric values are quarantined with their raw values."""

from pricecrate.analytics.listings import price_listings
from pricecrate.analytics.wholesale import market_quotes
from pricecrate.sources.table import Table
from pricecrate.statements import load_statement
from tests.support.compare import assert_rows_equal


def test_retail_rows_without_valid_price_are_quarantined(spark, data, tmp_path):
    price_listings(spark, data.folder, tmp_path)
    quarantined_df = (
        Table(spark, tmp_path / "unreadable_listings").read().drop("reason")
    )
    expected = data.sql(f"""
        SELECT {", ".join(quarantined_df.columns)}
        FROM master_archive ANTI JOIN (FROM ({load_statement("price_listings")}) WHERE price > 0) USING (run_id, row_pos)
        WHERE site IN ('BigBasket', 'DMart', 'Hyperpure', 'JioMart')
    """)
    assert_rows_equal(quarantined_df, expected.to_pylist())


def test_quarantined_quotes_preserve_raw_values(spark, data, tmp_path):
    market_quotes(spark, data.folder, tmp_path)
    columns = [
        "run_id",
        "row_pos",
        "status",
        "agmarknet_max",
        "agmarknet_min",
        "agmarknet_modal",
    ]
    expected = data.sql(f"""
        SELECT {", ".join(columns)}
        FROM ({load_statement("market_quotes")}) JOIN master_archive USING (run_id, row_pos)
        WHERE status <> 'ok'
    """)
    assert_rows_equal(
        Table(spark, tmp_path / "doubtful_quotes").read().select(*columns),
        expected.to_pylist(),
    )
