"""Cluster near-duplicate documents using LSH banding of SetSketch registers, verified on the full shingle sets.

Candidate pairs are never materialized as rows, and no bucket is truncated:

1. Documents with identical shingle sets are linked immediately, and only one representative continues.
2. Each LSH bucket picks the member with the most collisions as its hub. Buckets with the same hub form a candidate
   group. Heavily overlapping groups, such as those from a shared page template, are merged.
3. Groups are split into blocks of bounded weight. Each block is compared internally and against the hub.
   This resolves all small groups and connects a near-duplicate cluster of any size in linear time.
4. That leaves the members of large groups that aren't connected to the hub. Most share too few shingles with
   other components to have any more links and are pruned. The rest are encoded as diffs against the group's
   majority shingles, which allows much larger blocks, and are compared with every other block in the group.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecrate.llm import setsketch
from pricecrate.llm.columns import unused_name
from pricecrate.llm.shards import split_into_shards, with_shard_results
from pricecrate.llm.shingles import (
    SimilarityConfig,
    link_near_duplicates_by_diff,
    link_near_duplicates,
    compute_shingle_sets,
)
from pricecrate.operators.components import connected_components
from pricecrate.operators.joins import broadcast_if_small, lookup
from pricecrate.session import get_shuffle_partitions, staged

# Added to each member's shingle count to get its weight, which caps a block at about 500 members.
_MEMBER_WEIGHT = 512
# The equivalent overhead when only shingle diffs are compared, which is much cheaper per pair.
_DIFFERING_MEMBER_WEIGHT = 32
BLOCK_WEIGHT = 2**18


def with_sketches(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
) -> DataFrame:
    """Add each text's ``n_shingles``, a 128-bit ``fingerprint`` of its shingle set, and its sketch ``registers``."""

    def compute_sketch_columns(texts: pa.Array) -> tuple:
        shingle_sets = compute_shingle_sets(texts, likeness.shingle_words)
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), "<i8"
        )
        fingerprints = pa.StructArray.from_arrays(
            [digests[0::2], digests[1::2]], ["high", "low"]
        )
        registers = setsketch.compute_sketches(shingle_sets, likeness.registers)
        return (
            list(map(len, shingle_sets)),
            fingerprints,
            [row.tobytes() for row in registers],
        )

    schema = "n_shingles bigint, fingerprint struct<high: bigint, low: bigint>, registers binary"
    return with_shard_results(documents, [text], schema, compute_sketch_columns)


def near_duplicate_groups(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size forms a
    single shingle. ``component_id`` is the smallest id in the connected component of near duplicates, and that
    document is ``kept``. Ids must be integers. ``block_weight`` bounds task memory and does not affect the result.

    A null or blank text has no shingles and forms its own cluster. Rows with the same id count as one document,
    which gets the links of all their texts. Rows with a null id are never clustered and are always kept. Empty
    input produces empty output. A task needs up to 30 times the size of its longest text in memory.
    """
    texts = documents.select(
        F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")
    )
    bucketed = with_sketches(texts, likeness).withColumn(
        "buckets", _band_keys(likeness)
    )
    sketches = staged(bucketed.drop("text", "registers"))
    linkable = sketches.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    exact_duplicates = staged(_find_exact_duplicates(linkable))
    representatives = linkable.join(
        broadcast_if_small(exact_duplicates), ["doc_id", "fingerprint"], "left_anti"
    )

    candidate_groups = staged(_build_candidate_groups(representatives))
    is_large = _block_count(block_weight) > 1
    has_large_groups = not candidate_groups.filter(is_large).isEmpty()
    candidate_groups = (
        staged(_merge_overlapping_groups(candidate_groups, block_weight))
        if has_large_groups
        else candidate_groups
    )
    texts = _get_member_texts(candidate_groups, texts)
    near_duplicate_edges = _links(
        _build_hub_tiles(candidate_groups, block_weight), texts, likeness
    )
    components = connected_components(
        exact_duplicates.select("doc_id", "original").union(near_duplicate_edges)
    )
    clusters = _relabel_components(
        sketches.select("doc_id", "n_shingles", F.col("doc_id").alias("label")),
        components,
    )

    if has_large_groups:
        large_groups = candidate_groups.filter(is_large)
        shingle_sets = _build_shingle_sets(
            _get_member_texts(large_groups, texts), components, likeness
        )
        members = _filter_linkable_members(
            large_groups, components, shingle_sets, likeness
        )
        if not members.isEmpty():
            tiles = _build_cross_component_tiles(
                _with_shingle_differences(members, shingle_sets), block_weight
            )
            clusters = _relabel_components(
                clusters, connected_components(_find_verified_edges(tiles, likeness))
            )
    is_kept = F.col("doc_id").eqNullSafe(F.col("label"))
    return clusters.select(
        "doc_id",
        "n_shingles",
        F.col("label").alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, from each cluster found by ``near_duplicate_groups``.

    The row with the smallest id is kept; if that id is duplicated, the one whose text sorts last. Rows with
    a null id are always kept.
    """
    clusters = near_duplicate_groups(documents, likeness, doc_id, text).filter(
        F.col("doc_id").isNotNull()
    )
    id_counts = clusters.groupBy("doc_id", "kept").count()
    duplicate_ids = staged(id_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    temp_col = unused_name(documents, "_other")

    def join_on_ids(ids: DataFrame, how: str) -> DataFrame:
        return documents.join(
            broadcast_if_small(ids.select("doc_id").toDF(temp_col)),
            F.col(doc_id) == F.col(temp_col),
            how,
        )

    # Only rows that share an id need to be sorted by text.
    row_number = F.row_number().over(Window.partitionBy(doc_id).orderBy(F.desc(text)))
    deduplicated = (
        join_on_ids(duplicate_ids.filter("kept"), "left_semi")
        .withColumn(temp_col, row_number)
        .filter(F.col(temp_col) == 1)
    )
    return join_on_ids(duplicate_ids, "left_anti").union(deduplicated.drop(temp_col))


def _band_keys(likeness: SimilarityConfig) -> Column:
    band_bytes = likeness.band_width * setsketch.REGISTER_DTYPE.itemsize
    bands = range(likeness.bands)
    return F.array(
        *(
            F.xxhash64(
                F.lit(band), F.substring("registers", band * band_bytes + 1, band_bytes)
            )
            for band in bands
        )
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return documents whose shingle set also occurs under a smaller id, with the smallest id as ``original``."""
    id_ranges = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    duplicate_fingerprints = id_ranges.filter(F.col("original") < F.col("last")).drop(
        "last"
    )
    matched = lookup(
        sketches.select("doc_id", "fingerprint"),
        duplicate_fingerprints,
        ["fingerprint"],
    )
    return matched.filter(F.col("doc_id") != F.col("original"))


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    return staged(
        texts.join(broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi")
    )


def _build_candidate_groups(representatives: DataFrame) -> DataFrame:
    """Return the members of each ``hub``'s candidate group, with the group's ``size`` and ``weight``.

    Documents that share an LSH bucket always share a group.
    """
    bucket_entries = representatives.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    shared_buckets = bucket_entries.groupBy("bucket").count().filter(F.col("count") > 1)
    collision_count = F.sum("count").over(Window.partitionBy("doc_id"))
    colliding_entries = staged(
        lookup(bucket_entries, shared_buckets, ["bucket"])
        .withColumn("collisions", collision_count)
        .drop("count")
    )

    # Packing the score into one number keeps this a hash aggregate; the hash in the low bits only breaks ties.
    hub_score = F.shiftleft("collisions", 20) + F.pmod(
        F.xxhash64("doc_id"), F.lit(2**20)
    )
    hubs = colliding_entries.groupBy("bucket").agg(
        F.max_by("doc_id", hub_score).alias("hub")
    )
    return _with_group_totals(lookup(colliding_entries, hubs, ["bucket"]))


def _with_group_totals(members: DataFrame) -> DataFrame:
    distinct_members = staged(members.select("hub", "doc_id", "n_shingles").distinct())
    return lookup(
        distinct_members,
        distinct_members.groupBy("hub").agg(*_group_total_columns()),
        ["hub"],
    )


def _group_total_columns(weight: Column | None = None) -> tuple[Column, Column]:
    weight = F.col("n_shingles") + _MEMBER_WEIGHT if weight is None else weight
    return F.count("*").alias("size"), F.sum(weight).alias("weight")


def _merge_overlapping_groups(
    candidate_groups: DataFrame, block_weight: int
) -> DataFrame:
    """Merge groups with the same heaviest overlapping group, if that at most doubles the comparison cost.

    This holds when they share most of their members, whose texts would otherwise be shuffled to each group.
    """
    cost = F.col("weight").cast("double") * F.greatest("weight", F.lit(block_weight))
    with_heaviest = candidate_groups.withColumn(
        "heaviest", F.max(F.struct("weight", "hub")).over(Window.partitionBy("doc_id"))
    )
    leaders = staged(
        with_heaviest.groupBy("hub").agg(
            F.max("heaviest").hub.alias("leader"), F.max(cost).alias("cost")
        )
    )
    merged_members = (
        lookup(candidate_groups, leaders, ["hub"])
        .select("leader", "doc_id", "n_shingles")
        .distinct()
    )
    unmerged_costs = leaders.groupBy("leader").agg(F.sum("cost").alias("cost_apart"))
    accepted_merges = (
        merged_members.groupBy("leader")
        .agg(*_group_total_columns())
        .join(unmerged_costs, "leader")
        .filter(cost <= 2 * F.col("cost_apart"))
    )
    with_leaders = lookup(
        candidate_groups,
        lookup(leaders, accepted_merges, ["leader"], "left_semi"),
        ["hub"],
        "left",
    )
    return _with_group_totals(
        with_leaders.withColumn("hub", F.coalesce("leader", "hub"))
    )


def _block_count(block_weight: int) -> Column:
    return F.least("size", F.ceil(F.col("weight") / block_weight))


def _build_hub_tiles(candidate_groups: DataFrame, block_weight: int) -> DataFrame:
    """Build one tile per block of each candidate group, replicating the hub to every tile."""
    n_blocks = _block_count(block_weight)
    member_tile = F.array(F.pmod(F.xxhash64("doc_id"), n_blocks))
    tiles = F.when(
        F.col("doc_id") == F.col("hub"), F.sequence(F.lit(0), n_blocks - 1)
    ).otherwise(member_tile)
    return candidate_groups.select("hub", F.explode(tiles).alias("tile"), "doc_id")


def _build_shingle_sets(
    texts: DataFrame, components: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return each text's ``shingles`` and current ``label``, with a ``set_id`` to distinguish texts sharing an id."""
    labelled = _relabel_components(
        texts.withColumn("label", F.col("doc_id")), components
    )

    def compute_shard_shingles(shard: pa.Array) -> list:
        return [
            [
                shingles.view(np.int64)
                for shingles in compute_shingle_sets(shard, likeness.shingle_words)
            ]
        ]

    shingle_sets = with_shard_results(
        labelled, ["text"], "shingles array<bigint>", compute_shard_shingles
    ).drop("text")
    return staged(
        shingle_sets.withColumns(
            {
                "set_id": F.monotonically_increasing_id(),
                "n_shingles": F.size("shingles"),
            }
        )
    )


def _filter_linkable_members(
    candidate_groups: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Keep the members that share enough shingles with other components to form a link.

    ``with_hub`` flags members of the hub's component. Groups that contain only such members are dropped.
    """
    shingles = shingle_sets.withColumn("shingle", F.explode("shingles")).drop(
        "shingles"
    )
    cross_component_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("label") != F.max("label")).alias("is_spread"))
        .filter("is_spread")
    )
    linkable_sets = (
        lookup(shingles, cross_component_shingles, ["shingle"], "left_semi")
        .groupBy("doc_id", "set_id", "label", "n_shingles")
        .count()
        .filter(100 * F.col("count") >= likeness.min_percent * F.col("n_shingles"))
    )
    hub_labels = _relabel_components(
        candidate_groups.select("hub", "doc_id", F.col("hub").alias("label")),
        components,
    )
    remaining = hub_labels.withColumnRenamed("label", "hub_label").join(
        linkable_sets, "doc_id"
    )
    members = staged(
        remaining.select(
            "hub", "set_id", (F.col("label") == F.col("hub_label")).alias("with_hub")
        )
    )
    return lookup(
        members,
        members.filter(~F.col("with_hub")).select("hub").distinct(),
        ["hub"],
        "left_semi",
    )


def _with_shingle_differences(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Add ``differences``, the symmetric difference between a member's shingles and its group's majority shingles."""
    member_shingles = lookup(members, shingle_sets, ["set_id"])
    shingle_counts = (
        member_shingles.select("hub", F.explode("shingles").alias("shingle"))
        .groupBy("hub", "shingle")
        .count()
    )
    with_group_sizes = lookup(
        shingle_counts, members.groupBy("hub").agg(F.count("*").alias("size")), ["hub"]
    )
    # The collected list is bounded: it has fewer than twice as many shingles as the average member.
    majority_sets = (
        with_group_sizes.filter(2 * F.col("count") > F.col("size"))
        .groupBy("hub")
        .agg(F.collect_list("shingle").alias("core"))
    )
    majority_set = F.coalesce("core", F.array())
    differences = F.concat(
        F.array_except("shingles", majority_set),
        F.array_except(majority_set, "shingles"),
    )
    with_differences = lookup(
        member_shingles, majority_sets, ["hub"], "left"
    ).withColumn("differences", differences)
    return staged(with_differences.drop("shingles", "core"))


def _build_cross_component_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Build one tile per pair of blocks in a group, skipping pairs where both belong to the hub's component.

    To preserve parallelism, blocks grow beyond about 500 members only once their group has a tile for every task.
    """
    totals = _group_total_columns(F.size("differences") + _DIFFERING_MEMBER_WEIGHT)
    n_partitions = get_shuffle_partitions(members.sparkSession)
    min_blocks = F.least(
        F.ceil(F.col("size") * _MEMBER_WEIGHT / block_weight),
        F.lit(isqrt(2 * n_partitions)),
        "size",
    )
    n_blocks = F.greatest(_block_count(block_weight), min_blocks)
    block_counts = (
        members.groupBy("hub", "with_hub").agg(*totals).withColumn("blocks", n_blocks)
    )
    layouts = block_counts.groupBy("hub").agg(
        F.sum(F.when(~F.col("with_hub"), F.col("blocks"))).alias("outer"),
        F.sum("blocks").alias("total"),
    )
    n_outer = F.col("outer")
    n_total = F.col("total")
    block = F.col("block")
    set_hash = F.xxhash64("set_id")
    with_blocks = lookup(members, layouts, ["hub"]).withColumn(
        "block",
        F.when(
            F.col("with_hub"), n_outer + F.pmod(set_hash, n_total - n_outer)
        ).otherwise(F.pmod(set_hash, n_outer)),
    )
    other_blocks = F.sequence(
        F.lit(0), F.when(F.col("with_hub"), n_outer).otherwise(n_total) - 1
    )
    tiles = F.transform(
        other_blocks,
        lambda other: F.least(block, other) * n_total + F.greatest(block, other),
    )
    return with_blocks.select(
        "hub",
        F.explode(tiles).alias("tile"),
        "block",
        "label",
        "n_shingles",
        "differences",
    )


def _find_verified_edges(tiles: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Compare the members of each tile. Tiles are small but CPU-heavy, so Spark must not coalesce their partitions."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        columns = (tile[name].to_numpy() for name in ("n_shingles", "label", "block"))
        edges = link_near_duplicates_by_diff(
            tile["differences"].combine_chunks(), *columns, likeness
        )
        return pa.table(list(edges.T), ["label", "other"])

    repartitioned = tiles.repartition(
        4 * get_shuffle_partitions(tiles.sparkSession), "hub", "tile"
    )
    return repartitioned.groupBy("hub", "tile").applyInArrow(
        compare_tile, "label bigint, other bigint"
    )


def _links(tiles: DataFrame, texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Co-locate the texts of each tile, compare them, and return the edges between connected ids."""
    tile_texts = broadcast_if_small(staged(tiles)).join(texts, "doc_id")
    sorted_texts = tile_texts.repartition("hub", "tile").sortWithinPartitions(
        "hub", "tile"
    )
    return sorted_texts.mapInArrow(
        partial(_compare_tiles, likeness), "label bigint, other bigint"
    )


def _compare_tiles(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table, offsets in _rebatch_by_tile(batches):
        shingle_sets, registers = [], []
        for texts in table["text"].chunks:
            shingle_sets += compute_shingle_sets(texts, likeness.shingle_words)
            registers.append(
                setsketch.compute_sketches(
                    shingle_sets[-len(texts) :], likeness.registers
                )
            )
        columns = shingle_sets, np.concatenate(registers), table["doc_id"].to_numpy()
        edges = [
            link_near_duplicates(*(column[start:end] for column in columns), likeness)
            for start, end in pairwise(offsets)
        ]
        yield pa.record_batch(list(np.concatenate(edges).T), ["label", "other"])


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, list[int]]]:
    """Rebatch sorted rows into shards aligned to tile boundaries, yielding each with its tile offsets."""
    pending_batches = []
    for batch in batches:
        for shard in split_into_shards(batch["text"]):
            table = pa.Table.from_batches([*pending_batches, batch[shard]])
            is_boundary = (np.diff(table["hub"].to_numpy()) != 0) | (
                np.diff(table["tile"].to_numpy()) != 0
            )
            offsets = [0, *np.flatnonzero(is_boundary) + 1]
            pending_batches = table[offsets[-1] :].to_batches()
            if offsets[-1]:
                yield table[: offsets[-1]], offsets
    if pending_batches:
        yield pa.Table.from_batches(pending_batches), [
            0,
            sum(map(len, pending_batches)),
        ]


def _relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``label`` with the smallest label in its connected component."""
    joined = df.join(
        broadcast_if_small(components.toDF("label", "smallest")), "label", "left"
    )
    return joined.withColumn("label", F.coalesce("smallest", "label")).drop("smallest")
