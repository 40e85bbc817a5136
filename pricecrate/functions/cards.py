"""Expressions that derive the site tables' text columns from product card and menu fields."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators in the concatenated menu and offer strings.
LABEL_SEPARATOR = ": "
OPTION_SEPARATOR = ", "
OFFER_SEPARATOR = " | "


def full_title(brand: Column, name: Column) -> Column:
    """Concatenate brand and name with a space; null if either is null."""
    return F.concat(brand, F.lit(" "), name)


def extract_category(title: Column) -> Column:
    """Return the part of the title before the first comma."""
    return F.substring_index(title, ",", 1)


def nth_match(matches: Column, n: int) -> Column:
    """Return the ``n``-th match (1-based); null if there are fewer than ``n``."""
    return F.get(matches, n - 1)


def format_option_label(label: Column, price: Column) -> Column:
    """Format a menu item as ``label: price``; null indicates a malformed item."""
    return F.concat(label, F.lit(LABEL_SEPARATOR), price)


def count_usable_options(
    options: Column, on_malformed: Literal["void", "truncate"]
) -> Column:
    """Count a menu's usable options: all of them, unless one is malformed (null).

    In that case ``truncate`` counts the options before the first malformed one, and ``void`` returns 0.
    """
    first_null_pos = F.array_position(
        F.transform(options, lambda option: option.isNull()), True
    )
    return F.when(first_null_pos == 0, F.size(options)).otherwise(
        first_null_pos - 1 if on_malformed == "truncate" else 0
    )


def concat_options(options: Column, usable_count: Column) -> Column:
    """Concatenate the first ``usable_count`` options in page order; null if there are none."""
    return F.nullif(
        F.array_join(F.slice(options, 1, usable_count.cast("int")), OPTION_SEPARATOR),
        F.lit(""),
    )


def concat_offers(has_tag: Column, offers: Column) -> Column:
    """Concatenate a card's bulk offers; null if the card has no offer tag, even if it lists offers."""
    return F.when(has_tag, F.array_join(offers, OFFER_SEPARATOR))


def chunks(cells: Column, width: int) -> Column:
    """Cut a flat list of cells into rows of ``width``; an incomplete rest is ignored."""
    row_placeholders = F.array_repeat(
        F.lit(0), F.floor(F.size(cells) / width).cast("int")
    )
    return F.transform(
        row_placeholders, lambda _, i: F.slice(cells, i * width + 1, width)
    )
