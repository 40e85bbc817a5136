"""Merkle manifest of a dataset: one root digest covering every row, and a short inclusion proof for each row.

The rows of each group (e.g. a language) are the leaves of one tree. The roots of these trees, the *subroots*,
are the leaves of a top-level tree. Rows are hashed during the scan, so digests are shuffled instead of contents.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecrate.llm.merkle_trees import MerkleForest, compute_root_from_proof
from pricecrate.operators.joins import lookup
from pricecrate.operators.ordered import with_row_number_by_range
from pricecrate.session import staged
from pricecrate.sources.filesystem import Folder, escape_glob

_PROOF_COLUMNS = ("leaf", "subroot", "root", "proof")
_LEAF_COLUMNS = ("tree", "key", "digest")
_METADATA_FILE = "manifest.json"


def leaf_digest(columns: Sequence[str]) -> Column:
    """Return the SHA-256 of a row, encoding each value as ``<byte length>:<string value>`` and null as ``-``."""
    values = (F.col(name).cast("string") for name in columns)
    encoded_values = (
        F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )
        for value in values
    )
    return F.sha2(F.concat(*encoded_values), 256)


@dataclass(frozen=True)
class Manifest:
    """Per-group Merkle trees (``groups``) and their ``top`` tree, over the ``columns`` of rows identified by ``key``."""

    groups: MerkleForest
    top: MerkleForest
    columns: Sequence[str]
    key: str

    @classmethod
    def build(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        key: str = "doc_id",
        group: str = "lang",
        fanout: int = 2,
    ) -> Self:
        """Build a manifest with one leaf per row, sorted in ascending order by ``group`` and then ``key``.

        Null keys and the null group sort first, and ties on the key are broken by digest. Duplicate rows produce
        duplicate leaves. Null and empty values hash differently, and texts are never truncated. Only ``columns``
        are hashed. Empty input has no leaves and no root.
        """
        digests = staged(
            df.select(group, key, leaf_digest(columns)).toDF(*_LEAF_COLUMNS)
        )
        return cls._grown(digests, columns, key, fanout)

    @classmethod
    def _grown(
        cls, digests: DataFrame, columns: Sequence[str], key: str, fanout: int
    ) -> Self:
        groups = MerkleForest.grow(_rank_leaves(digests), fanout)
        subroots = (
            groups.roots()
            .select(F.lit(0), "tree", "digest")
            .toDF("tree", "key", "digest")
        )
        return cls(
            groups, MerkleForest.grow(_rank_leaves(subroots), fanout), columns, key
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Load a manifest saved by ``write``."""
        folder = Folder(spark, path)
        metadata = json.loads(folder.read_text(_METADATA_FILE))

        def read_forest(name: str) -> MerkleForest:
            tables = (
                spark.read.parquet(escape_glob(f"{folder.path}/{name}/{table}"))
                for table in ("leaves", "nodes")
            )
            return MerkleForest(*tables, metadata["fanout"], metadata["heights"][name])

        return cls(
            read_forest("groups"),
            read_forest("top"),
            metadata["columns"],
            metadata["key"],
        )

    def write(self, path: str) -> None:
        """Write the trees to a new folder, then ``manifest.json`` with the root. Never overwrites a manifest."""
        folder = Folder(self.top.leaves.sparkSession, path)
        forests = {"groups": self.groups, "top": self.top}
        for name, forest in forests.items():
            forest.leaves.write.parquet(f"{folder.path}/{name}/leaves")
            forest.nodes.write.parquet(f"{folder.path}/{name}/nodes")
        metadata = {
            "root": self.root(),
            "columns": list(self.columns),
            "key": self.key,
            "fanout": self.top.fanout,
        }
        heights = {name: forest.height for name, forest in forests.items()}
        folder.write_text(_METADATA_FILE, json.dumps(metadata | {"heights": heights}))

    def root(self) -> str | None:
        """Return the root digest to publish."""
        return self.top.roots().agg(F.max("digest")).first()[0]

    def leads_to(self, expected_root: str | None) -> bool:
        """Check that rebuilding the trees from the leaves yields ``expected_root``, without trusting stored nodes."""
        leaves = self.groups.leaves.select(*_LEAF_COLUMNS)
        return (
            self._grown(leaves, self.columns, self.key, self.top.fanout).root()
            == expected_root
        )

    def updated(
        self,
        upserts: DataFrame,
        withdrawn: DataFrame | None = None,
        group: str = "lang",
    ) -> Self:
        """Return a new manifest with ``upserts`` replacing all rows with their keys, and ``withdrawn`` keys deleted.

        The result equals a full rebuild, but only ``upserts`` are read and hashed. Keys are matched null-safely,
        and a key in both ``withdrawn`` and ``upserts`` is upserted. ``group`` must match the original build.
        """
        new_leaves = staged(
            upserts.select(group, self.key, leaf_digest(self.columns)).toDF(
                *_LEAF_COLUMNS
            )
        )
        affected_keys = (
            new_leaves.select("key")
            if withdrawn is None
            else new_leaves.select("key").union(withdrawn.select(self.key))
        )
        unchanged_leaves = lookup(
            self.groups.leaves, affected_keys.distinct(), ["key"], "left_anti"
        ).select(*_LEAF_COLUMNS)
        return self._grown(
            staged(unchanged_leaves.union(new_leaves)),
            self.columns,
            self.key,
            self.top.fanout,
        )

    def differences(self, df: DataFrame) -> DataFrame:
        """Diff ``df`` against the manifest by key, returning each ``finding`` and the ``n_rows`` it affects.

        A finding is ``changed``, ``unknown``, ``missing``, or ``repeated`` (more copies than in the manifest). The
        result is empty only if both sides have the same rows with the same counts. Keys are matched null-safely.
        """
        actual_digests = df.select(self.key, leaf_digest(self.columns)).toDF(
            "key", "digest"
        )
        return self._findings(self.groups.leaves, actual_digests)

    def changes_to(self, newer: Self) -> DataFrame:
        """Return the ``differences`` between this manifest and a ``newer`` one, skipping groups with equal subroots."""
        if (list(self.columns), self.key) != (list(newer.columns), newer.key):
            raise ValueError(
                "manifests can be compared only if they have the same columns and key"
            )

        def get_changed_group_leaves(manifest: Self, other: Self) -> DataFrame:
            changed_subroots = lookup(
                manifest.top.leaves, other.top.leaves, ["key", "digest"], "left_anti"
            )
            return lookup(
                manifest.groups.leaves,
                changed_subroots.select(F.col("key").alias("tree")),
                ["tree"],
                "left_semi",
            )

        return self._findings(
            get_changed_group_leaves(self, newer), get_changed_group_leaves(newer, self)
        )

    def proofs(self) -> DataFrame:
        """Return each row's key, ``leaf``, ``subroot``, ``root`` and ``proof`` (see ``compute_root_from_proof``)."""
        leaf_proofs = self._with_proofs(
            self.groups.leaves.withColumnRenamed("digest", "leaf")
        )
        return leaf_proofs.select(F.col("key").alias(self.key), *_PROOF_COLUMNS)

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify each row of ``df``, a full or partial copy of the dataset, against the proof for its key.

        Returns the columns of ``proofs``, the ``folded_root`` recomputed from the row's current contents, and
        ``verified``, which is true if that matches the root. If several leaves share a key, the first one with a
        matching digest is used, falling back to the first overall. Rows with unknown keys get nulls and fail
        verification.
        """
        leaves = self.groups.leaves
        first_position = F.min(F.struct("tree", "rank", F.col("digest").alias("leaf")))
        by_key = staged(
            leaves.groupBy("key").agg(
                first_position.alias("first"), F.count("*").alias("n_leaves")
            )
        )
        duplicate_key_leaves = lookup(
            leaves, by_key.filter(F.col("n_leaves") > 1), ["key"], "left_semi"
        )
        by_digest = duplicate_key_leaves.groupBy("key", "digest").agg(
            first_position.alias("equal")
        )

        actual_digests = df.select(self.key, leaf_digest(self.columns)).toDF(
            "key", "digest"
        )
        matched = lookup(
            lookup(actual_digests, by_key, ["key"], "left"),
            by_digest,
            ["key", "digest"],
            "left",
        )
        leaf_positions = matched.withColumn(
            "place", F.coalesce("equal", "first")
        ).select("key", "digest", "place.*")
        recomputed = self._with_proofs(leaf_positions).withColumn(
            "folded_root", compute_root_from_proof(F.col("digest"), F.col("proof"))
        )
        is_verified = (
            (F.col("folded_root") == F.col("root")).eqNullSafe(True).alias("verified")
        )
        return recomputed.select(
            F.col("key").alias(self.key), *_PROOF_COLUMNS, "folded_root", is_verified
        )

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the key and ``leaf`` of each manifest row whose key is not in ``df``."""
        missing_leaves = lookup(
            self.groups.leaves,
            df.select(F.col(self.key).alias("key")),
            ["key"],
            "left_anti",
        )
        return missing_leaves.select("key", "digest").toDF(self.key, "leaf")

    def _findings(self, expected: DataFrame, actual: DataFrame) -> DataFrame:
        signed_rows = expected.select("key", "digest", F.lit(-1).alias("sign")).union(
            actual.select("key", "digest", F.lit(1))
        )
        net, is_known = F.col("net"), F.col("is_known")
        net_counts = signed_rows.groupBy("key", "digest").agg(
            F.sum("sign").alias("net"), (F.min("sign") < 0).alias("is_known")
        )
        count_exprs = {
            "missing": F.when(net < 0, -net),
            "unknown": F.when(~is_known, net),
        }
        count_exprs["repeated"] = F.when(is_known & (net > 0), net)
        aggregations = (
            F.zeroifnull(F.sum(count)).alias(name)
            for name, count in count_exprs.items()
        )
        by_key = net_counts.filter(net != 0).groupBy("key").agg(*aggregations)

        changed_count = F.least("missing", "unknown")
        counts = F.array(
            changed_count,
            F.col("missing") - changed_count,
            F.col("unknown") - changed_count,
            "repeated",
        )
        findings = by_key.select(
            "key",
            F.explode(F.map_from_arrays(F.lit(["changed", *count_exprs]), counts)),
        )
        return findings.filter(F.col("value") > 0).toDF(self.key, "finding", "n_rows")

    def _with_proofs(self, leaf_positions: DataFrame) -> DataFrame:
        root_proof = (
            self.top.roots().toDF("tree", "root").withColumn("proof", F.array())
        )
        subroot_proofs = self.top.with_proofs(self.top.leaves, root_proof).select(
            "key", "digest", "root", "proof"
        )
        return self.groups.with_proofs(
            leaf_positions,
            staged(subroot_proofs.toDF("tree", "subroot", "root", "proof")),
        )


def _rank_leaves(digests: DataFrame) -> DataFrame:
    return staged(
        with_row_number_by_range(digests, ["tree"], ["key", "digest"], "rank")
    )
