"""Transform parsed wholesale market pages into one row per commodity and variety.

Commodities are expanded one at a time, so a run has several snapshots that overlap and may conflict.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecrate.functions.cards import chunks
from pricecrate.operators.ordered import first_per_key, with_row_number
from pricecrate.plans.pages import LINEAGE_COLUMNS, is_allowed_attempt, is_ready
from pricecrate.sites import Site

# A variety has four cells: its name and the maximum, minimum and modal price.
CELLS_PER_VARIETY = 4
BLOCK_ORDER = ("row_pos", "attempt", "capture_id")


def is_commodity_block(row: Column) -> Column:
    """Check whether a commodity row has a label and was expanded to show at least one detail cell."""
    return row["label"].isNotNull() & F.get(row["cells"], 0).isNotNull()


def select_first_blocks(pages: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Deduplicate blocks per run, site and commodity, preferring the topmost row, then the earliest attempt."""
    rows = pages.filter(is_ready() & is_allowed_attempt(sites)).select(
        "run_id",
        "site",
        "attempt",
        *LINEAGE_COLUMNS,
        F.posexplode("records").alias("row_pos", "row"),
    )
    blocks = (
        rows.filter(is_commodity_block(F.col("row")))
        .select("*", "row.label", "row.cells")
        .drop("row")
    )
    return first_per_key(blocks, ["run_id", "site", "label"], BLOCK_ORDER)


def market_rows(pages: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Return one row per variety, with the same schema as retail rows and a null search term."""
    blocks = with_row_number(
        select_first_blocks(pages, sites),
        ["run_id", "site"],
        F.col("row_pos"),
        BLOCK_ORDER,
        "card_pos",
    )
    varieties = blocks.select(
        "*",
        F.posexplode(chunks(F.col("cells"), CELLS_PER_VARIETY)).alias(
            "item_pos", "variety"
        ),
    )
    return varieties.select(
        "run_id",
        "site",
        F.lit(None).cast("string").alias("search_term"),
        F.col("card_pos").cast("int"),
        "item_pos",
        F.concat(F.array("label"), "variety").alias("cells"),
        *LINEAGE_COLUMNS,
    )
