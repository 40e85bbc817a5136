"""Compare the generic operators with pure Python reference implementations on skewed data with one hot key."""

from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from pricecrate.analytics.sketches import frequent_titles
from pricecrate.operators.components import connected_components
from pricecrate.operators.joins import (
    as_of_join,
    bloom_filter_by_runs,
    lookup,
    semi_join_runs,
)
from pricecrate.operators.medians import (
    banded_median,
    median_from_counts,
    exact_median,
    trailing_value_counts,
)
from pricecrate.operators.ordered import (
    first_per_key,
    with_row_number_by_range,
    with_part_number,
    with_row_number,
    with_previous_row,
)
from pricecrate.operators.similarity import SimilarSets
from tests.support.compare import assert_rows_equal, rows
from tests.support.graphs import find_connected_components
from tests.support.model import group_by
from tests.support.tables import time_after_start

SKEWED_KEYS = ["hot"] * 5 + ["a", "b", "", None]


@pytest.fixture(scope="module")
def series(spark):
    rng = Random(1)
    records = [
        (rng.choice(SKEWED_KEYS), position, rng.randint(1, 60))
        for position in rng.sample(range(-500, 500), 400)
    ]
    rows_by_key = group_by(sorted(records, key=lambda row: row[1]), lambda row: row[0])
    return (
        spark.createDataFrame(records, "key string, place long, value long"),
        rows_by_key,
    )


def test_row_numbering(series):
    df, rows_by_key = series
    expected = [
        (*row, row_number)
        for group in rows_by_key.values()
        for row_number, row in enumerate(group)
    ]
    assert_rows_equal(
        with_row_number(df, ["key"], F.shiftright("place", 4), ["place"], "number"),
        expected,
    )
    assert_rows_equal(
        with_row_number_by_range(df, ["key"], ["place"], "number"), expected
    )


@pytest.mark.parametrize("size", [1, 7, 30, 100, 1000])
def test_splits_small_and_large_groups_into_parts(series, configure, size):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1 if size in (7, 100) else "10m"}
    )
    df, rows_by_key = series
    expected = [
        (*row, row_number // size)
        for group in rows_by_key.values()
        for row_number, row in enumerate(group)
    ]
    assert_rows_equal(
        with_part_number(
            df, ["key"], F.shiftright("place", 6), ["place"], size, "part"
        ),
        expected,
    )


def test_trailing_window_medians(spark):
    rng, window = Random(5), timedelta(days=3)
    queries = {
        (rng.choice(SKEWED_KEYS), time_after_start(hours=12 * rng.randrange(40)))
        for _ in range(80)
    }
    events = [
        (
            rng.choice(SKEWED_KEYS),
            time_after_start(hours=12 * rng.randrange(40)),
            rng.randrange(9),
            2,
        )
        for _ in range(300)
    ]
    counts_df = trailing_value_counts(
        spark.createDataFrame(list(queries), "key string, time timestamp"),
        spark.createDataFrame(
            events, "key string, time timestamp, value long, count long"
        ),
        ["key"],
        "time",
        "value",
        window,
    )
    window_values = {
        query: [
            e[2]
            for e in events
            if e[0] == query[0] and query[1] - window <= e[1] < query[1]
        ]
        * 2
        for query in queries
    }
    expected = [
        (*query, float(median(values)), len(values))
        for query, values in window_values.items()
        if values
    ]
    assert_rows_equal(median_from_counts(counts_df, ["key", "time"], "value"), expected)


def test_first_and_previous_rows(series):
    df, rows_by_key = series
    assert_rows_equal(
        first_per_key(df, ["key"], ["place"]),
        [group[0] for group in rows_by_key.values()],
    )
    expected = [
        (*row, prev and prev[1:])
        for group in rows_by_key.values()
        for prev, row in pairwise([None, *group])
    ]
    assert_rows_equal(
        with_previous_row(df, ["key"], F.shiftright("place", 3), ["place"], ["value"]),
        expected,
    )


def test_medians(series):
    df, rows_by_key = series
    expected = [
        (key, float(median(row[2] for row in group)), len(group))
        for key, group in rows_by_key.items()
    ]
    assert_rows_equal(exact_median(df, ["key"], "value"), expected)
    for width in (1, 7):
        assert_rows_equal(
            banded_median(
                df.groupBy("key", "value").count(),
                ["key"],
                "value",
                F.floor(F.col("value") / width),
            ),
            expected,
        )


def test_as_of_join(spark):
    rng = Random(2)
    queries = [
        (rng.choice(SKEWED_KEYS), time_after_start(minutes=rng.randrange(200)))
        for _ in range(300)
    ]
    events = {
        (rng.choice(SKEWED_KEYS), time_after_start(minutes=rng.randrange(200))): number
        for number in range(40)
    }
    tolerance = timedelta(minutes=10)

    def get_latest_event(key, time):
        return max(
            (
                (ts, n)
                for (event_key, ts), n in events.items()
                if event_key == key and time - tolerance <= ts <= time
            ),
            default=None,
        )

    joined_df = as_of_join(
        spark.createDataFrame(queries, "key string, time timestamp"),
        spark.createDataFrame(
            [(*event, n) for event, n in events.items()],
            "key string, time timestamp, number int",
        ),
        ["key"],
        "time",
        tolerance,
        block=timedelta(minutes=3),
    )
    assert_rows_equal(joined_df, [(*row, get_latest_event(*row)) for row in queries])


def test_lookup_matches_null_keys(spark):
    left_df = spark.createDataFrame([(None,), ("",), ("a",)], "key string")
    right_df = spark.createDataFrame([(None, 1), ("a", 2)], "key string, value int")
    assert_rows_equal(
        lookup(left_df, right_df, ["key"], "left"), [(None, 1), ("", None), ("a", 2)]
    )


def test_semi_join_drops_unmatched_runs_with_and_without_broadcast(spark):
    captures_df = spark.range(10).toDF("run_id")
    runs_df = spark.range(2, 7, 2).toDF("run_id")
    assert_rows_equal(semi_join_runs(captures_df, runs_df), [(2,), (4,), (6,)])
    assert_rows_equal(semi_join_runs(captures_df, runs_df, words=1), [(2,), (4,), (6,)])
    assert_rows_equal(semi_join_runs(captures_df, runs_df.limit(0)), [])


def test_semi_join_removes_false_positives_from_saturated_bloom_filter(spark):
    captures_df = spark.range(1000).toDF("run_id")
    runs_df = spark.range(0, 1000, 2).selectExpr("int(id) AS run_id")
    assert bloom_filter_by_runs(captures_df, runs_df, words=2).count() > 900
    assert_rows_equal(semi_join_runs(captures_df, runs_df, words=2), rows(runs_df))


def reference_similar_pairs(sets, threshold):
    pairs = (
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
    )
    return [
        (a, b, overlap / union)
        for a, b, overlap, union in pairs
        if overlap and overlap >= threshold * union
    ]


def create_set_arrays_df(spark, sets):
    records = [
        (set_id, "abc"[set_id % 3], sorted(members))
        for set_id, members in enumerate(sets)
    ]
    return spark.createDataFrame(records, "set_id int, side string, members array<int>")


def create_set_members_df(spark, sets):
    members_df = create_set_arrays_df(spark, sets).select(
        "set_id", F.size("members"), F.explode("members")
    )
    return members_df.toDF("set_id", "size", "member")


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(3, 5), Fraction(3, 4)], ids=str
)
def test_similarity_joins_find_all_pairs(spark, threshold):
    rng = Random(3)
    sizes = rng.choices([0, 1, 2, 3, 4, 5, 6, 7, 8, 12, 20], k=150)
    sets = [
        {0, *rng.sample(range(size + 5), size), rng.choice([0, 0, -set_id])}
        for set_id, size in enumerate(sizes)
    ]
    expected = reference_similar_pairs(sets, threshold)
    assert_rows_equal(
        SimilarSets.of_arrays(create_set_arrays_df(spark, sets), threshold).pairs(),
        expected,
    )
    assert_rows_equal(
        SimilarSets.of_members(create_set_members_df(spark, sets), threshold).pairs(),
        expected,
    )


@pytest.mark.parametrize("with_sides", [False, True])
def test_links_connect_similar_sets_without_enumerating_all_pairs(spark, with_sides):
    rng, threshold = Random(9), Fraction(3, 5)
    near_duplicates = [{1, 2, 3, -i} for i in range(1, 900)]
    random_sets = [
        {1, *rng.sample(range(2, rng.choice([8, 40])), rng.randint(1, 5))}
        for _ in range(300)
    ]
    sets = near_duplicates + random_sets
    if with_sides:
        similar_sets = SimilarSets.of_arrays(
            create_set_arrays_df(spark, sets), threshold, sides="abc"
        )
    else:
        similar_sets = SimilarSets.of_members(
            create_set_members_df(spark, sets), threshold
        )
    links = rows(similar_sets.links())

    pairs = {
        (a, b)
        for a, b, _ in reference_similar_pairs(sets, threshold)
        if not with_sides or a % 3 != b % 3
    }
    actual, expected = (
        {
            frozenset(component)
            for component in find_connected_components(range(len(sets)), edges)
        }
        for edges in (links, pairs)
    )
    assert actual == expected and len(expected) > 5
    assert set(links) <= pairs and len(links) < 15 * len(sets) < len(pairs) / 10


def test_connected_components_of_long_chain_star_and_isolated_edges(spark):
    rng = Random(4)
    edges = [
        *pairwise(rng.sample(range(120), 120)),
        *((500, leaf) for leaf in range(400, 600)),
        (7, 7),
        (900, 901),
        (901, 900),
    ]
    rng.shuffle(edges)
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )


def test_frequent_titles_when_cardinality_exceeds_sketch_capacity(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 500})
    titles = (
        ["hot"] * 7000
        + ["just in"] * 200
        + ["out"] * 99
        + [f"rare {i}" for i in range(12_701)]
    )
    Random(5).shuffle(titles)
    actual = rows(
        frequent_titles(
            spark.createDataFrame(
                [("site", title) for title in titles], "site string, title string"
            ),
            0.01,
        )
    )
    assert {title for _, title, _, _ in actual} == {"hot", "just in"}
    assert all(
        0 <= Counter(titles)[title] - estimate <= 50 and total == 20_000
        for _, title, estimate, total in actual
    )
