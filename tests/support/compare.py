"""Helpers for comparing Spark results with expected rows, ignoring row order."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def collect_as_dicts(df: DataFrame) -> list[dict]:
    """Collect DataFrame rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def rows(df: DataFrame) -> list[tuple]:
    """Collect DataFrame rows as tuples."""
    return [_normalize_value(record) for record in collect_as_dicts(df)]


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence | dict]) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order, with a small tolerance for floats."""
    actual_rows = rows(df)
    expected_rows = [_normalize_value(row) for row in expected]

    def mask_floats(row: tuple) -> tuple:
        return tuple("float" if isinstance(value, float) else value for value in row)

    def extract_floats(row: tuple) -> list[float]:
        return [value for value in row if isinstance(value, float)]

    actual_counts = Counter(map(mask_floats, actual_rows))
    expected_counts = Counter(map(mask_floats, expected_rows))
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus: {unexpected[:3]}\n{len(missing)} lacking: {missing[:3]}"

    key_order = {key: index for index, key in enumerate(actual_counts)}
    sorted_sides = (
        sorted(side, key=lambda row: (key_order[mask_floats(row)], extract_floats(row)))
        for side in (actual_rows, expected_rows)
    )
    for actual_row, expected_row in zip(*sorted_sides, strict=True):
        pairs = zip(
            extract_floats(actual_row), extract_floats(expected_row), strict=True
        )
        assert all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in pairs
        ), f"{actual_row} != {expected_row}"
