"""Tests that compare the manifest with a pure-Python Merkle tree implementation."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from pricecrate.llm.manifest import Manifest
from pricecrate.llm.merkle_trees import compute_root_from_proof
from pricecrate.llm.queries import MANIFEST_COLUMNS, compute_proof_digests, read_corpus
from tests.llm.corpora import digest
from tests.support.compare import assert_rows_equal
from tests.support.model import group_by

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def reference_leaf_hash(row):
    return digest(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes, fanout):
    """Return the root hash and each leaf's proof: its left and right sibling hashes at every level."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, fanout)
            proof.append(
                (
                    "".join(sibling_groups[group_index][:offset]),
                    "".join(sibling_groups[group_index][offset + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            digest("".join(siblings)) for siblings in sibling_groups
        ], leaves_per_node * fanout
    return nodes[0] if nodes else None, proofs


def reference_merkle_proofs(rows, fanout=2):
    leaves = [(row[2], row[0], reference_leaf_hash(row)) for row in rows]
    leaves.sort(key=lambda leaf: [(value is not None, value) for value in leaf])
    groups = list(group_by(leaves, lambda leaf: leaf[0]).values())
    trees = [
        reference_merkle_tree([leaf for _, _, leaf in group], fanout)
        for group in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fanout
    )
    return [
        (doc_id, leaf, subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs, strict=True
        )
        for (_, doc_id, leaf), proof in zip(group, proofs, strict=True)
    ]


def reference_digests(rows, rows_to_verify):
    leaf_hash_by_doc_id = {row[0]: reference_leaf_hash(row) for row in rows_to_verify}
    expected = []
    for doc_id, leaf, subroot, root, proof in reference_merkle_proofs(rows):
        computed_hash = leaf_hash_by_doc_id[doc_id]
        for left, right in proof:
            computed_hash = digest(left + computed_hash + right)
        expected.append(
            (
                doc_id,
                leaf,
                subroot,
                root,
                digest("".join(map("".join, proof))),
                computed_hash,
                computed_hash == root,
            )
        )
    return expected


def test_unchanged_corpus_passes_verification(spark, corpus):
    documents = read_corpus(spark, corpus.folder)
    rows = corpus.rows("documents", *MANIFEST_COLUMNS)
    assert_rows_equal(
        compute_proof_digests(documents, documents), reference_digests(rows, rows)
    )


@pytest.mark.parametrize("fanout", [2, 7])
def test_proofs_match_reference_for_varied_tree_sizes_and_multiple_tiers(spark, fanout):
    group_sizes = {
        None: 3,
        "": 2,
        "Z": 256,
        "a": 257,
        "é": 513,
        "￿": 49,
        "😀": 2500,
    } | {f"g{n}": 1 for n in range(260)}
    langs = [lang for lang, size in group_sizes.items() for _ in range(size)]
    rows = [
        (index * 7919 % 10_007 - 5000, "s", lang, None, f"text {index}")
        for index, lang in enumerate(langs)
    ]
    proofs = Manifest.build(
        spark.createDataFrame(rows, SCHEMA), MANIFEST_COLUMNS, fanout=fanout
    ).proofs()
    result = proofs.withColumn(
        "holds", compute_root_from_proof(F.col("leaf"), F.col("proof")) == F.col("root")
    )
    assert_rows_equal(
        result, [(*proof, True) for proof in reference_merkle_proofs(rows, fanout)]
    )


def test_single_leaf_is_root(spark):
    df = spark.createDataFrame([(-1, "", None, 2, "é")], SCHEMA)
    leaf = digest("2:-10:-1:22:é")
    assert_rows_equal(
        compute_proof_digests(df, df), [(-1, leaf, leaf, leaf, digest(""), leaf, True)]
    )


def test_stored_manifest_detects_changed_unknown_and_missing_rows(spark, tmp_path):
    def create_df(rows):
        colliding_columns = dict.fromkeys(
            ["tree", "key", "digest", "rank", "leaf", "root", "proof", "block"],
            F.lit("mine"),
        )
        return spark.createDataFrame(rows, SCHEMA).withColumns(colliding_columns)

    def create_row(doc_id, text, lang="en"):
        return doc_id, None, lang, 0, text

    unchanged_rows = [
        create_row(1, "a"),
        create_row(1, "a"),
        create_row(1, "b"),
        create_row(None, "c"),
        create_row(2, None, "de"),
    ]
    rows = [*unchanged_rows, create_row(3, ""), create_row(4, "d"), create_row(5, "e")]
    Manifest.build(create_df(rows), MANIFEST_COLUMNS).write(tmp_path / "a [manifest]")
    manifest = Manifest.read(spark, tmp_path / "a [manifest]")
    assert manifest.root() == reference_merkle_proofs(rows)[0][3]

    # Simulate tampering: change a text, replace an empty text with null, change a language and add a row.
    tampered_df = create_df(
        [
            *unchanged_rows,
            create_row(1, "x"),
            create_row(3, None),
            create_row(4, "d", "de"),
            create_row(9, "f"),
        ]
    )
    assert_rows_equal(
        manifest.verify(tampered_df).select(
            "doc_id", F.isnotnull("folded_root"), "verified"
        ),
        [
            *((row[0], True, True) for row in unchanged_rows),
            *((doc_id, doc_id != 9, False) for doc_id in (1, 3, 4, 9)),
        ],
    )
    assert_rows_equal(
        manifest.missing(tampered_df), [(5, reference_leaf_hash(rows[-1]))]
    )
    with pytest.raises(Exception, match="already exists"):
        manifest.write(tmp_path / "a [manifest]")


def test_incremental_update_matches_full_rebuild_and_reports_changes(spark):
    def create_df(rows):
        colliding_columns = dict.fromkeys(
            ["tree", "key", "digest", "sign", "net", "finding"], F.lit("mine")
        )
        return spark.createDataFrame(rows, SCHEMA).withColumns(colliding_columns)

    def create_row(doc_id, text, lang="en"):
        return doc_id, None, lang, None, text

    unchanged_rows = [
        create_row(1, "a", "de"),
        create_row(2, None, None),
        create_row(3, "long " * 10**5),
    ]
    original_rows = [
        *unchanged_rows,
        create_row(4, "b"),
        create_row(4, "b"),
        create_row(5, ""),
        create_row(None, "c"),
        create_row(6, "d", "fr"),
        create_row(7, "e"),
    ]
    delta = [
        create_row(4, "b"),
        create_row(5, ""),
        create_row(5, ""),
        create_row(5, ""),
        create_row(None, "C"),
        create_row(7, "e", None),
        create_row(0, "f", "it"),
    ]
    old_manifest = Manifest.build(create_df(original_rows), MANIFEST_COLUMNS, fanout=3)
    new_manifest = old_manifest.updated(
        create_df(delta),
        withdrawn=create_df(
            [create_row(6, None), create_row(7, None), create_row(99, None)]
        ),
    )
    assert_rows_equal(
        new_manifest.proofs(), reference_merkle_proofs(unchanged_rows + delta, fanout=3)
    )

    expected = [
        (4, "missing", 1),
        (5, "repeated", 2),
        (None, "changed", 1),
        (7, "changed", 1),
    ]
    expected += [(6, "missing", 1), (0, "unknown", 1)]
    assert_rows_equal(old_manifest.changes_to(new_manifest), expected)
    assert_rows_equal(
        old_manifest.differences(create_df(unchanged_rows + delta)), expected
    )
    assert new_manifest.differences(create_df(unchanged_rows + delta)).isEmpty()
    assert old_manifest.updated(create_df([]), create_df(original_rows)).root() is None


def test_tampered_leaves_fail_root_verification(spark):
    manifest = Manifest.build(
        spark.createDataFrame([(n, "s", "en", 1, "a") for n in range(5)], SCHEMA),
        ["doc_id"],
    )
    # Simulate tampering: delete a row from the manifest to hide that it is missing from a copy.
    tampered_manifest = replace(
        manifest,
        groups=replace(
            manifest.groups, leaves=manifest.groups.leaves.filter("key < 4")
        ),
    )
    assert (
        tampered_manifest.root() == manifest.root()
        and not tampered_manifest.leads_to(manifest.root())
    )


def test_text_column_is_not_shuffled(spark, given):
    documents = read_corpus(spark, given.folder)
    query_execution = compute_proof_digests(documents, documents)._jdf.queryExecution()
    plan_nodes = spark._jvm.PythonSQLUtils.explainString(
        query_execution, "formatted"
    ).split("\n\n")
    exchanges = [node for node in plan_nodes if ") Exchange" in node]
    assert exchanges and not any("text#" in exchange for exchange in exchanges)
