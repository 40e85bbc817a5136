"""Exact Jaccard similarity self-joins on sets, without comparing all pairs.

The joins use prefix, length and positional filtering (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for
Near Duplicate Detection", 2008). Members are sorted by ascending frequency, and two sets can only be
similar if their prefixes overlap. A very frequent member, such as one found in a third of all sets, sorts
last in each of them and so generates no candidate pairs.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecrate.operators.components import connected_components
from pricecrate.operators.joins import lookup
from pricecrate.operators.ordered import first_per_key, with_row_number
from pricecrate.session import staged

# Sets that share a member are salted across tasks, with about this many sets per salt value.
_SETS_PER_SALT = 1_000
_HASH_BITS_PER_BLOCK = 8
# A member shared by more sets than this is a hot key. Its sets are first linked through a few pivots.
_LARGE_GROUP_THRESHOLD = 200
_NUM_PIVOTS = 4


def _meets_threshold(count: Column, min_ratio: Fraction, total: Column) -> Column:
    return count * min_ratio.denominator >= total * min_ratio.numerator


def _with_frequency(members: DataFrame) -> DataFrame:
    return lookup(
        members,
        members.groupBy("member").agg(F.count("*").alias("frequency")),
        ["member"],
        "left",
    )


class SimilarSets:
    """Finds sets whose Jaccard similarity meets a threshold. Construct with ``of_arrays`` or ``of_members``."""

    def __init__(
        self,
        ranked_members: DataFrame,
        threshold: Fraction,
        count_shared: Callable[[DataFrame], DataFrame],
        sides: Sequence[str] = (),
    ):
        self._threshold = threshold
        self._count_shared = count_shared
        self._sides = list(sides)
        remaining = F.col("size") - F.col("rank")
        size = F.col("size")
        # In the smaller of two similar sets, the first shared member falls within an even shorter prefix.
        in_short_prefix = _meets_threshold(
            remaining, 2 * threshold / (1 + threshold), size
        )
        prefixes = ranked_members.filter(
            (F.col("frequency") > 1) & _meets_threshold(remaining, threshold, size)
        ).withColumns(
            {
                "side": F.col("side") if sides else F.lit(""),
                "rest": remaining,
                "is_early": in_short_prefix,
            }
        )
        self._prefixes = staged(
            prefixes.select(
                "member", "frequency", "set_id", "side", "size", "rest", "is_early"
            )
        )

    @classmethod
    def of_arrays(
        cls, sets: DataFrame, threshold: Fraction, sides: Sequence[str] = ()
    ) -> Self:
        """Build from rows with a unique ``set_id`` and an array of distinct ``members``, such as the words of a title.

        If ``sides`` is given, each set's ``side`` must be one of them, and sets on the same side are never compared.
        """
        members = sets.withColumns(
            {"size": F.size("members"), "member": F.explode("members")}
        ).drop("members")
        frequency_window = Window.partitionBy("set_id").orderBy("frequency", "member")
        ranked_members = _with_frequency(members).withColumn(
            "rank", F.row_number().over(frequency_window) - 1
        )

        def count_shared(pairs: DataFrame) -> DataFrame:
            for id_col in ("left", "right"):
                pairs = lookup(
                    pairs,
                    sets.select("set_id", "members").toDF(id_col, f"{id_col}_members"),
                    [id_col],
                    "left",
                )
            return pairs.withColumn(
                "shared", F.size(F.array_intersect("left_members", "right_members"))
            )

        return cls(ranked_members, threshold, count_shared, sides)

    @classmethod
    def of_members(
        cls, members: DataFrame, threshold: Fraction, min_shared: int = 1
    ) -> Self:
        """Build from distinct rows of ``set_id``, ``size`` and ``member``, for sets too large for an array."""
        frequency_bucket = F.floor(F.log2("frequency")).alias("rarity")
        member_hash = F.xxhash64("member")
        block = F.struct(
            frequency_bucket, F.shiftright(member_hash, 64 - _HASH_BITS_PER_BLOCK)
        )
        ranked_members = with_row_number(
            _with_frequency(members),
            ["set_id"],
            block,
            [frequency_bucket, member_hash, "member"],
            "rank",
        )

        def count_shared(pairs: DataFrame) -> DataFrame:
            left_members, right_members = (
                members.select("set_id", "member").toDF(id_col, "member")
                for id_col in ("left", "right")
            )
            intersection = lookup(
                lookup(pairs, left_members, ["left"]),
                right_members,
                ["right", "member"],
                "left_semi",
            )
            shared_counts = intersection.groupBy(*pairs.columns).agg(
                F.count("*").alias("shared")
            )
            return shared_counts.filter(F.col("shared") >= min_shared)

        return cls(ranked_members, threshold, count_shared)

    def pairs(self) -> DataFrame:
        """Return each similar pair once, as ``left`` (the lower id), ``right`` (the higher id) and ``similarity``."""
        return self._verified(
            self._candidates(self._prefixes.filter("is_early"), self._prefixes)
        )

    def links(self) -> DataFrame:
        """Return a subset of similar pairs (``left``, ``right``) with the same connected components as all pairs.

        A large cluster of similar sets has too many pairs to enumerate. Sets that share a hot member are therefore
        first compared with a few pivots, which connects most of the cluster. The exact join then only has to
        pair the outliers: for each member, the sets outside its largest component.
        """
        prefixes = self._prefixes
        hot_members = (
            prefixes.filter("is_early")
            .groupBy("member")
            .count()
            .filter(F.col("count") > _LARGE_GROUP_THRESHOLD)
        )
        if hot_members.isEmpty():
            return self.pairs().drop("similarity")

        hot_prefixes = lookup(
            prefixes, hot_members, ["member"], "left_semi"
        ).withColumn("draw", F.xxhash64("member", "set_id"))
        pivot_candidates = hot_prefixes.filter("is_early").withColumn(
            "lot", F.pmod("draw", _NUM_PIVOTS)
        )
        pivots = first_per_key(
            pivot_candidates, ["member", "side", "lot"], ["draw", "set_id"]
        )
        pivot_edges = staged(
            self._verified(self._candidates(pivots, hot_prefixes)).drop("similarity")
        )

        components = connected_components(pivot_edges).toDF("set_id", "group")
        with_component = prefixes.join(components, "set_id", "left").withColumn(
            "group", F.coalesce("group", "set_id")
        )
        component_sizes = (
            with_component.filter("is_early").groupBy("member", "group").count()
        )
        largest_components = component_sizes.groupBy("member").agg(
            F.max(F.struct("count", "group")).alias("largest")
        )
        with_largest = staged(lookup(with_component, largest_components, ["member"]))

        in_short_prefix = F.col("is_early")
        is_outlier = F.col("group") != F.col("largest.group")
        with_largest_frequency = with_largest.withColumn(
            "frequency", F.col("largest.count")
        )
        outlier_candidates = self._candidates(
            with_largest.filter(is_outlier & in_short_prefix), with_largest
        ).union(
            self._candidates(
                with_largest_frequency.filter(is_outlier & ~in_short_prefix),
                with_largest_frequency.filter(~is_outlier & in_short_prefix),
            )
        )
        return pivot_edges.union(self._verified(outlier_candidates).drop("similarity"))

    def _candidates(self, small_df: DataFrame, large_df: DataFrame) -> DataFrame:
        """Return pairs that share a member and pass the positional filter.

        ``large_df`` is salted, and ``small_df`` is replicated for each salt value.
        """
        num_salts = F.ceil(F.col("frequency") / _SETS_PER_SALT)
        partner_sides = (
            F.array_remove(F.lit(self._sides), F.col("side"))
            if self._sides
            else F.array("side")
        )
        entry = F.struct("set_id", "size", "rest")
        replicated = small_df.select(
            "member",
            entry,
            F.explode(partner_sides),
            F.explode(F.sequence(F.lit(0), num_salts - 1)),
        )
        salted = large_df.select(
            "member", entry, "side", F.pmod(F.xxhash64("set_id"), num_salts)
        )
        joined = replicated.toDF("member", "a", "side", "salt").join(
            salted.toDF("member", "b", "side", "salt"), ["member", "side", "salt"]
        )
        ids = (F.col("a.set_id"), F.col("b.set_id"))
        total_size = F.col("a.size") + F.col("b.size")
        can_meet_threshold = _meets_threshold(
            F.least("a.rest", "b.rest"),
            self._threshold / (1 + self._threshold),
            total_size,
        )
        candidates = joined.filter((ids[0] != ids[1]) & can_meet_threshold)
        return candidates.select(F.least(*ids), F.greatest(*ids), total_size).toDF(
            "left", "right", "sizes"
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        intersection_size = F.col("shared")
        union_size = F.col("sizes") - F.col("shared")
        similar_pairs = self._count_shared(candidates.distinct()).filter(
            _meets_threshold(intersection_size, self._threshold, union_size)
        )
        return similar_pairs.select(
            "left", "right", (intersection_size / union_size).alias("similarity")
        )
