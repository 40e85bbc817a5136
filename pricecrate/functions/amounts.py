"""Numeric parsing of display text: rupee amounts, pack weights and prices per kilogram."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_AMOUNT_PATTERN = r"[0-9]++(?:,[0-9]++)*+(?:\.[0-9]++)?"
_WEIGHT_PATTERN = (
    r"(?i)(?<![0-9])[0-9]++(?: ?x ?[0-9]++)?(?:\.[0-9]++)? ?(?:kg|gm|g)(?![a-z])"
)
MAX_GRAMS = 1_000_000


def amount(text: Column) -> Column:
    """The first number in a text as ``decimal(12,2)``; null if there is none, or it is zero or too large."""
    digits = F.concat(
        F.lit("0"), F.replace(F.regexp_extract(text, _AMOUNT_PATTERN, 0), F.lit(","))
    )
    return F.nullif(digits.try_cast("decimal(12,2)"), F.lit(0))


def _extract_first_weight(text: Column) -> Column:
    return F.lower(F.regexp_extract(text, _WEIGHT_PATTERN, 0))


def _to_grams(weight: Column) -> Column:
    pack_count = F.when(
        weight.contains("x"), F.substring_index(weight, "x", 1).try_cast("decimal(9,0)")
    ).otherwise(1)
    quantity = F.btrim(F.substring_index(weight, "x", -1), F.lit(" kgm")).try_cast(
        "decimal(22,15)"
    )
    grams_per_unit = (
        F.when(weight.contains("k"), 1000).otherwise(1).cast("decimal(4,0)")
    )
    return F.when(
        weight != "", (pack_count * grams_per_unit * quantity).try_cast("decimal(7,0)")
    )


def _null_if_out_of_range(grams: Column) -> Column:
    return F.when(grams.between(1, MAX_GRAMS), grams.cast("bigint"))


# Parse the first weight in a string, such as "2 x 250 g", into whole grams; null outside 1 g to 1 tonne.
# Steps reference their input several times, so apply them sequentially instead of nesting the expressions.
WEIGHT_PARSING_STEPS = (_extract_first_weight, _to_grams, _null_if_out_of_range)


def per_kilogram(price: Column, weight: Column) -> Column:
    """Return the price per kilogram, given the price of ``weight`` grams."""
    return (price * 1000 / weight.cast("decimal(7,0)")).cast("decimal(16,2)")


def exact_mean(values: Column) -> Column:
    """Return the mean of a decimal column as a double. The sum is exact, so the result is independent of row order."""
    return F.try_divide(F.sum(values).cast("double"), F.count(values))
