"""Merkle trees stored as DataFrames, with each node labelled by the interval of leaf ranks it covers.

The intervals are nested, so no parent or child pointers are needed. A leaf's ancestors are the nodes whose intervals
contain its rank, and its siblings at each level are the ancestor's children that cover the rest of the interval.

Levels are processed in tiers. Within a tier, at most ``max(256, fanout)`` nodes merge into a single node, which
bounds the rows per grouping or join key regardless of tree size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecrate.operators.columns import union_all
from pricecrate.operators.joins import lookup
from pricecrate.session import staged

_NODES_PER_TIER = 256
_NODE_FIELDS = ("first", "end", "digest")


@dataclass(frozen=True)
class MerkleForest:
    """One Merkle tree per value of the nullable ``tree`` column.

    Attributes:
        leaves: ``tree``, ``rank`` (consecutive from 0) and ``digest``.
        nodes: Internal nodes: ``tree``, ``level`` (from 1), the rank interval [``first``, ``end``), ``digest``,
            and ``children``, which holds ``first``, ``end`` and ``digest`` for each child.
        fanout: Number of consecutive nodes per parent. A parent's digest is the SHA-256 of its children's
            concatenated hex digests. The last parent of a level may have fewer children, even just one.
            A single leaf is its own root.
        height: Level of the highest root.
    """

    leaves: DataFrame
    nodes: DataFrame
    fanout: int
    height: int

    @classmethod
    def grow(cls, leaves: DataFrame, fanout: int) -> Self:
        """Build the trees from materialized ``leaves``, with one shuffle per tier."""
        if fanout < 2:
            raise ValueError(
                f"a parent needs room for at least two children, not {fanout}"
            )
        max_rank = leaves.agg(F.zeroifnull(F.max("rank"))).first()[0]
        height = next(level for level in range(64) if fanout**level > max_rank)
        child_nodes = leaves.select("tree", "rank", F.col("rank") + 1, "digest").toDF(
            "tree", *_NODE_FIELDS
        )
        tiers = []
        for levels in _tier_levels(fanout, height):
            tiers.append(staged(_build_tier_nodes(child_nodes, levels, fanout)))
            child_nodes = tiers[-1].filter(F.col("level") == levels[-1])
        return cls(leaves, union_all(tiers), fanout, height)

    def roots(self) -> DataFrame:
        """Return the root ``digest`` of each ``tree``, taken from its highest node that starts at rank 0."""
        first_leaves = self.leaves.filter(F.col("rank") == 0).select(
            "tree", F.lit(0).alias("level"), "digest"
        )
        leftmost_nodes = first_leaves.union(
            self.nodes.filter(F.col("first") == 0).select(first_leaves.columns)
        )
        return leftmost_nodes.groupBy("tree").agg(
            F.max_by("digest", "level").alias("digest")
        )

    def with_proofs(self, df: DataFrame, root_proofs: DataFrame) -> DataFrame:
        """Add the inclusion ``proof`` for each row's ``tree`` and ``rank``, or null if the tree does not exist.

        A proof has one step per ancestor, bottom-up, holding the concatenated digests of the ``left`` and ``right``
        siblings. ``root_proofs`` has one row per tree, with the ``proof`` that continues above its root. That proof
        and the other columns are propagated down tier by tier, so a large tree does not become a skewed join key.
        """
        parent_proofs = root_proofs.withColumn("block", F.lit(0))
        for levels in reversed(list(_tier_levels(self.fanout, self.height))):
            probe_leaves = self.leaves.filter(
                F.col("rank") % self.fanout ** (levels[0] - 1) == 0
            ).select("tree", "rank")
            tier_steps = lookup(
                df if levels[0] == 1 else probe_leaves,
                self._steps(probe_leaves, levels),
                ["tree", "rank"],
                "left",
            )
            block_start = _interval_start(
                F.col("rank"), F.lit(self.fanout ** levels[-1])
            )
            joined = lookup(
                tier_steps.withColumn("block", block_start),
                parent_proofs,
                ["tree", "block"],
                "left",
            ).drop("block")
            proofs = joined.withColumn(
                "proof", F.concat(F.coalesce("steps", F.array()), "proof")
            ).drop("steps")
            parent_proofs = proofs.withColumnRenamed("rank", "block")
        return proofs

    def _steps(self, probe_leaves: DataFrame, levels: range) -> DataFrame:
        """Return the proof ``steps`` of ``probe_leaves`` at the given ``levels``.

        All intervals of a level start at multiples of the same width. Bucketing on that start turns the
        range join into an equi-join that matches at most one node per leaf and level.
        """
        rank = F.col("rank")
        join_keys = ["tree", "level", "first"]
        width_by_level = F.create_map(
            *(F.lit(value) for level in levels for value in (level, self.fanout**level))
        )
        ancestor_keys = probe_leaves.select(
            "tree", "rank", F.explode(width_by_level).alias("level", "width")
        )
        ancestor_keys = ancestor_keys.select(
            "tree",
            "rank",
            "level",
            _interval_start(rank, F.col("width")).alias("first"),
        )
        tier_nodes = self.nodes.filter(F.col("level").between(levels[0], levels[-1]))
        ancestors = lookup(ancestor_keys, tier_nodes, join_keys).filter(
            rank < F.col("end")
        )

        left = F.filter("children", lambda child: child["end"] <= rank)
        right = F.filter("children", lambda child: child["first"] > rank)
        step = F.struct(
            F.array_join(left.digest, "").alias("left"),
            F.array_join(right.digest, "").alias("right"),
        )
        steps = F.sort_array(F.collect_list(F.struct("level", step.alias("step")))).step
        return ancestors.groupBy("tree", "rank").agg(steps.alias("steps"))


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root digest from a leaf digest and its proof. Returns null if either is null."""
    return F.aggregate(
        proof,
        leaf,
        lambda digest, step: F.sha2(F.concat(step.left, digest, step.right), 256),
    )


def _tier_levels(fanout: int, height: int) -> Iterator[range]:
    """Return the level range of each tier, bottom-up. There is always at least one tier."""
    levels_per_tier = max(
        (n_levels for n_levels in range(1, 9) if fanout**n_levels <= _NODES_PER_TIER),
        default=1,
    )
    return (
        range(start, start + levels_per_tier)
        for start in range(1, max(height, 1) + 1, levels_per_tier)
    )


def _interval_start(rank: Column, width: Column) -> Column:
    return rank - rank % width


def _build_tier_nodes(child_nodes: DataFrame, levels: range, fanout: int) -> DataFrame:
    """Build the nodes of ``levels`` from the level below, aggregating each subtree of the tier into one row."""
    block_start = _interval_start(F.col("first"), F.lit(fanout ** levels[-1]))
    blocks = child_nodes.groupBy("tree", block_start).agg(
        F.sort_array(F.collect_list(F.struct(*_NODE_FIELDS))).alias("below")
    )
    level_cols = {level: f"level_{level}" for level in levels}
    for level, name in level_cols.items():
        blocks = blocks.withColumn(
            name, _build_parent_nodes(F.col(level_cols.get(level - 1, "below")), fanout)
        )
    by_level = blocks.select(
        "tree", F.posexplode(F.array(*level_cols.values())).alias("step", "nodes")
    )
    return by_level.select(
        "tree", (F.col("step") + levels[0]).alias("level"), F.inline("nodes")
    )


def _build_parent_nodes(nodes: Column, fanout: int) -> Column:
    """Build the parents of consecutive nodes. Returns null for a root, i.e. a single node starting at rank 0."""

    def build_parent(children: Column) -> Column:
        return F.struct(
            F.array_min(children["first"]).alias("first"),
            F.array_max(children["end"]).alias("end"),
            F.sha2(F.array_join(children["digest"], ""), 256).alias("digest"),
            children.alias("children"),
        )

    def slice_children(start: Column) -> Column:
        return F.transform(
            F.slice(nodes, start, fanout),
            lambda node: F.struct(*(node[n].alias(n) for n in _NODE_FIELDS)),
        )

    sibling_groups = F.transform(
        F.sequence(F.lit(1), F.size(nodes), F.lit(fanout)), slice_children
    )
    return F.when(
        F.array_max(nodes["first"]) > 0, F.transform(sibling_groups, build_parent)
    )
