"""Column helpers shared by several operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII strings use ``lower``, which is equivalent and much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def unused_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def flatten_struct(rows: DataFrame, struct_col: str) -> DataFrame:
    """Expand a struct column into top-level columns, overwriting any columns with the same names."""
    fields = rows.schema[struct_col].dataType.names
    return rows.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, wrapping ``value`` in an array so it is evaluated once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def array_sum(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(
        values, F.lit(0).cast("bigint"), lambda total, value: total + value
    )
