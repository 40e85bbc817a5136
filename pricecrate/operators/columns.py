"""Projections and unions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    After a plain projection, Spark inlines an expression into every filter that references it. Generator
    output is never inlined, while filters on the other columns are still pushed down to the scan.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns), F.inline(F.array(values))
    )


def filter_not_null(df: DataFrame, *column_names: str) -> DataFrame:
    """Keep rows where all of the given expensive columns are non-null, without evaluating them twice."""
    computed_df = compute_once(df, {name: F.col(name) for name in column_names})
    return computed_df.filter(
        reduce(and_, (F.col(name).isNotNull() for name in column_names))
    ).select(*df.columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def checksum(*columns: Column | str) -> Column:
    """Return an order-independent aggregate checksum for detecting changes to a group's rows."""
    return F.sum(F.xxhash64(*columns).cast("decimal(28)"))
