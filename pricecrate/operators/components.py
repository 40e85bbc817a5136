"""Connected components for graphs of any size and diameter.

Alternates large-star and small-star steps (Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii,
"Connected Components in MapReduce and Beyond", 2014). Each step is a per-node minimum and a join, so
neither a component nor a high-degree node's neighbors are ever collected, and the edge count never grows.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecrate.operators.joins import lookup
from pricecrate.session import staged

_NODES_PER_CONTRACTION = 500_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, identified by its smallest node.

    The smallest node of each component is omitted from the result, as are isolated nodes.
    """
    input_edges = input_edges.toDF("node", "component")
    edges = staged(
        input_edges.hint("rebalance", "component").mapInArrow(
            _contract_local_edges, input_edges.schema
        )
    )
    while not _has_converged(edges):
        edges = staged(_small_star(staged(_large_star(edges))))
    return edges


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. no node that points to a smaller one has another edge."""
    endpoints_df = edges.select(
        F.posexplode(F.array("node", "component")).alias("side", "end")
    )
    node_status_df = endpoints_df.groupBy("end").agg(
        ((F.min("side") == 0) & (F.count("*") > 1)).alias("unsettled")
    )
    return node_status_df.filter("unsettled").isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbor, if it has a smaller one."""
    joined_df = lookup(
        edges, _min_neighbours(edges).toDF("component", "lowest"), ["component"], "left"
    )
    return joined_df.select(
        "node", F.coalesce("lowest", "component").alias("component")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbors to its minimum neighbor."""
    source_node = F.when(
        F.col("component") == F.col("lowest"), F.col("node")
    ).otherwise(F.col("component"))
    relinked_df = lookup(edges, _min_neighbours(edges), ["node"], "left").select(
        source_node, "lowest"
    )
    return relinked_df.toDF("node", "component").distinct()


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars with a size-bounded union-find, which saves most shuffle rounds."""
    parents = {}

    def find_root(node):
        """Return the smallest node in the set containing ``node``, using path halving to speed up later lookups."""
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    def flush_star_edges(schema: pa.Schema) -> pa.RecordBatch:
        edges = pa.record_batch(
            [list(parents), [find_root(node) for node in parents]], schema=schema
        )
        parents.clear()
        return edges

    for batch in batches:
        for endpoints in zip(*batch.to_pydict().values(), strict=True):
            min_root, max_root = sorted(map(find_root, endpoints))
            if min_root != max_root:
                parents[max_root] = min_root
        if len(parents) >= _NODES_PER_CONTRACTION:
            yield flush_star_edges(batch.schema)
    if parents:
        yield flush_star_edges(batch.schema)
