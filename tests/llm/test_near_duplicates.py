"""Tests that near-duplicate groups match an all-pairs comparison, regardless of partitioning."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from pricecrate.llm import setsketch
from pricecrate.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from pricecrate.llm.queries import near_duplicate_report
from pricecrate.llm.shingles import SimilarityConfig, link_near_duplicates_by_diff
from tests.llm.corpora import (
    ascii_lower,
    create_documents_df,
    generate_text,
    split_on_whitespace,
)
from tests.support.compare import assert_rows_equal


def reference_duplicate_groups(texts: dict[int, str], shingle_size: int) -> list[tuple]:
    shingle_sets, groups = {}, {doc_id: {doc_id} for doc_id in texts}
    for doc_id, text in texts.items():
        words = split_on_whitespace(ascii_lower(text))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets[doc_id] = {
            " ".join(words[start : start + shingle_size]) for start in starts
        }
    for left_id, right_id in combinations(texts, 2):
        sizes = sorted([len(shingle_sets[left_id]), len(shingle_sets[right_id])])
        if (
            sizes[0]
            and 5 * sizes[0] >= 4 * sizes[1]
            and 9 * len(shingle_sets[left_id] & shingle_sets[right_id])
            >= 4 * sum(sizes)
        ):
            merged_group = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged_group, merged_group)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def random_hashes(count):
    return np.random.default_rng(count).integers(0, 2**64, count, np.uint64)


def test_report_matches_all_pairs_comparison(spark, corpus):
    assert_rows_equal(
        near_duplicate_report(spark, corpus.folder),
        reference_duplicate_groups(corpus.texts, 4),
    )


@pytest.mark.parametrize("block_weight", [4000, 10**7])
def test_handles_large_clusters_transitive_chains_and_shared_passages(
    spark, block_weight
):
    rng = Random(3)
    base_words = generate_text("family", 100).split()
    chain_words = generate_text("chain", 400).split()

    def generate_variant(edit_count):
        edit_positions = rng.sample(range(len(base_words)), edit_count)
        return " ".join(
            rng.choice("xyz") if position in edit_positions else word
            for position, word in enumerate(base_words)
        )

    texts = [generate_variant(rng.randint(1, 4)) for _ in range(300)]
    texts += [f"{text} end" for text in texts[:60]]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        f"{generate_text('passage', 70)} {generate_text(seed, rng.randint(5, 40))}"
        for seed in range(150)
    ]
    rng.shuffle(texts)
    groups = near_duplicate_groups(
        create_documents_df(spark, texts).repartition(5), block_weight=block_weight
    )
    assert_rows_equal(groups, reference_duplicate_groups(dict(enumerate(texts)), 5))


@pytest.mark.parametrize("block_weight", [8000, 2**18])
def test_handles_templated_pages_mostly_just_below_threshold(spark, block_weight):
    rng = Random(5)
    template = generate_text("template", 200).split()
    texts = [
        " ".join(
            f"value{rng.randrange(8)}" if position % 20 == 10 else word
            for position, word in enumerate(template)
        )
        for _ in range(700)
    ]
    expected = reference_duplicate_groups(dict(enumerate(texts)), 4)
    assert 20 < sum(is_representative for *_, is_representative in expected) < 600
    assert_rows_equal(
        near_duplicate_groups(
            create_documents_df(spark, texts),
            SimilarityConfig(4),
            block_weight=block_weight,
        ),
        expected,
    )


@pytest.mark.parametrize("universe", [24, 60, 2000])
def test_linking_by_diff_matches_exact_jaccard_for_all_pairs(monkeypatch, universe):
    monkeypatch.setattr("pricecrate.llm.shingles._COUNTS_AT_ONCE", 500)
    rng = Random(universe)
    core_set = set(range(16))
    edges = set()
    monkeypatch.setattr(
        "pricecrate.llm.shingles._united",
        lambda roots, *endpoints: edges.update(zip(*endpoints)) or roots,
    )
    differences = [rng.sample(range(universe), rng.randrange(7)) for _ in range(120)]
    shingle_sets = [core_set.symmetric_difference(diff) for diff in differences]
    sizes = np.array(list(map(len, shingle_sets)))
    labels = np.arange(120)
    link_near_duplicates_by_diff(
        pa.array(differences), sizes, labels, labels % 2, SimilarityConfig()
    )
    candidate_pairs = [(a, b) for a in range(0, 120, 2) for b in range(1, 120, 2)]
    assert edges == {
        (a, b)
        for a, b in candidate_pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    }


def test_similarity_threshold_is_inclusive(spark):
    groups = near_duplicate_groups(
        create_documents_df(spark, ["a b c d", "a b c d e", "p q r", "p q r s"]),
        SimilarityConfig(1),
    )
    assert_rows_equal(
        groups.select("doc_id", "component_id"), [(0, 0), (1, 0), (2, 2), (3, 3)]
    )


def test_handles_duplicate_and_null_ids(spark):
    documents = create_documents_df(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (2, "a"),
            (2, "b"),
            (3, "b"),
            (None, "a"),
            (4, None),
            (5, ""),
        ],
    )
    assert_rows_equal(
        near_duplicate_groups(documents).drop("n_shingles"),
        [(1, 1, True)] * 2
        + [(2, 1, False)] * 2
        + [(3, 1, False), (None, None, True), (4, 4, True), (5, 5, True)],
    )
    assert_rows_equal(
        drop_near_duplicates(documents), [(1, "a"), (None, "a"), (4, None), (5, "")]
    )


def test_merged_sketches_equal_sketch_of_union():
    elements = random_hashes(3000)
    left_sketch, right_sketch, union_sketch, empty_sketch = setsketch.compute_sketches(
        [elements[:5], elements[3:], elements, elements[:0]], 200
    )
    assert (
        setsketch.merge(left_sketch, right_sketch) == union_sketch
    ).all() and not empty_sketch.any()


@pytest.mark.parametrize(
    ("first", "second", "common"),
    [(900, 900, 800), (400, 1000, 400), (500, 700, 200), (9, 9, 8)],
)
def test_joint_estimate_approximates_jaccard_similarity(first, second, common):
    elements = random_hashes(first + second - common)
    registers = setsketch.compute_sketches([elements[:first], elements[-second:]], 4096)
    likelihood = setsketch.JointLikelihood(
        registers[:1], registers[1:], np.array([first]), np.array([second])
    )
    assert likelihood.estimate()[0] == pytest.approx(common / len(elements), abs=0.025)
    assert likelihood.allows(0.8, 1e-6)[0] == (common / len(elements) >= 0.8)


def test_no_false_negatives_at_similarity_threshold():
    pairs = random_hashes(50 * 5000).reshape(-1, 50)
    left_sketches, right_sketches = (
        setsketch.compute_sketches(list(sets), 200)
        for sets in (pairs[:, :45], pairs[:, 5:])
    )
    sizes = np.full(len(pairs), 45)
    assert (
        (left_sketches == right_sketches)
        .reshape(len(pairs), SimilarityConfig().bands, -1)
        .all(axis=2)
        .any(axis=1)
        .all()
    )
    assert (
        setsketch.JointLikelihood(left_sketches, right_sketches, sizes, sizes)
        .allows(0.8, 1e-6)
        .all()
    )
