"""Tests for bit-sliced top-k search against a brute-force inner product ranking."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricecrate.llm import bit_slices
from pricecrate.llm.bit_slices import Segment
from pricecrate.llm.queries import neighbour_report
from pricecrate.llm.top_k import (
    build_index,
    build_incremental_segments,
    quantise_vector,
    search_index,
)
from pricecrate.session import staged
from pricecrate.sources.table import Table, save
from tests.support.compare import assert_rows_equal


def reference_top_k(rows, queries, k, skip_own=True):
    results = []
    for query_id, query_vector in queries:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in rows
            if not (skip_own and vec_id == query_id)
        ]
        ranked = sorted(
            (
                -sum(a * b for a, b in zip(query_vector, vector, strict=False)),
                candidate_id,
            )
            for candidate_id, vector in candidates
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def create_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")


def test_report_matches_brute_force_search(spark, corpus):
    rows = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in corpus.rows("embeddings", "vec_id", "embedding")
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    report_df = neighbour_report(spark, corpus.folder)
    assert report_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows_equal(
        report_df, reference_top_k(rows, [row for row in rows if row[0] % 50 == 0], 5)
    )


@settings(deadline=None, max_examples=300)
@given(
    *(st.integers(1, max_value) for max_value in (10**6, 150, 6, 29, 7, 9)),
    st.booleans(),
)
def test_segment_search_returns_top_k(
    seed, n_rows, n_dims, bits, k, summed_slices, skip_own
):
    rng = np.random.default_rng(seed)
    ids = rng.integers(-n_rows, n_rows, n_rows)
    vectors = rng.integers(-(2**bits), 2**bits, (n_rows, n_dims))
    matches = Segment.of_rows(ids, vectors).search(
        vectors[:4], ids[:4] if skip_own else None, k, summed_slices
    )
    rows = list(zip(ids.tolist(), vectors.tolist(), strict=True))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in reference_top_k(rows, rows[:4], k, skip_own)
    ]
    assert (
        list(zip(ids[matches.queries], matches.ids, matches.scores, strict=True))
        == expected
    )


def test_bitmaps_prune_most_candidates_before_exact_scoring(monkeypatch):
    vectors = np.random.default_rng(1).normal(0, 32, (8000, 64)).astype(np.int64)
    candidate_counts = []
    original_best = bit_slices.Matches.best
    monkeypatch.setattr(
        bit_slices.Matches,
        "best",
        lambda self, k: candidate_counts.append(len(self.ids))
        or original_best(self, k),
    )
    Segment.of_rows(np.arange(8000), vectors).search(
        vectors[:20], np.arange(20), 5, summed_slices=6
    )
    assert 20 * 5 <= sum(candidate_counts) < 20 * 8000 * 0.05


@pytest.mark.parametrize(
    ("segment_cells", "task_bytes"), [(10**6, 10**6), (1200, 3000)]
)
def test_results_are_independent_of_segment_and_task_size(
    spark, tmp_path, segment_cells, task_bytes
):
    vectors = np.random.default_rng(2).integers(-300, 300, (900, 40))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    index_df = save(
        build_index(
            create_vectors_df(spark, rows), "vector", segment_cells=segment_cells
        ),
        tmp_path,
    )
    matches_df = search_index(
        index_df, create_vectors_df(spark, rows), "vector", 3, task_bytes=task_bytes
    )

    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -(2**62))
    top_ids = np.argsort(-scores, kind="stable")[:, :3].tolist()
    assert_rows_equal(
        matches_df,
        [
            (q, rank, row, scores[q, row])
            for q in range(900)
            for rank, row in enumerate(top_ids[q], 1)
        ],
    )


@pytest.mark.parametrize("skip_own", [True, False])
def test_handles_duplicates_nulls_long_vectors_and_column_name_collisions(
    spark, skip_own
):
    rows = [
        (1, [2, 1]),
        (1, [2, 1]),
        (2, [1, 1]),
        (2, [-1, 0]),
        (3, [1] * 20_000),
        (4, [0, 5]),
    ]
    df = (
        create_vectors_df(spark, [*rows, (None, [9, 9]), (5, None)])
        .coalesce(1)
        .toDF("ids", "slices")
    )
    df = df.withColumns(
        dict.fromkeys(
            ["vec_id", "vector", "task", "asks", "score", "rank"], F.lit("mine")
        )
    )
    index_df = staged(build_index(df, "slices", "ids", segment_cells=6))
    assert index_df.count() == 4
    assert_rows_equal(
        search_index(index_df, df, "slices", 9, "ids", skip_own),
        reference_top_k(rows, rows, 9, skip_own),
    )


def test_incremental_index_matches_brute_force_search(spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(3).integers(-9, 9, (60, 4)).tolist()))
    index_table = Table(spark, tmp_path).append(
        build_index(create_vectors_df(spark, []), "vector")
    )
    for batch in (rows[:20], rows[10:45], [], [*rows, (None, [9] * 4)]):
        index_table.append(
            build_incremental_segments(
                index_table.read(),
                create_vectors_df(spark, batch).coalesce(1),
                "vector",
            )
        )
    assert_rows_equal(index_table.read().select("origin"), [(0,), (1,), (2,)])
    assert_rows_equal(
        search_index(index_table.read(), create_vectors_df(spark, rows), "vector", 4),
        reference_top_k(rows, rows, 4),
    )


def test_quantisation_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [
        [-0.001, 0.999, 1.0],
        [],
        [1e7],
        [1e30],
        [math.inf],
        [math.nan],
        [None],
        None,
    ]
    df = spark.createDataFrame(enumerate(vectors), "id int, vector array<double>")
    expected = [[-1, 255, 256], [], [2_560_000_000], *[None] * 5]
    assert_rows_equal(
        df.select("id", quantise_vector("vector", 256)), enumerate(expected)
    )
