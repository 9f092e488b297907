"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cabstand.operators.joins import join_aggregate
from cabstand.scratch import materialize

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges_df: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` in the edge list with the minimum node ID of its ``component``.

    ``edges_df`` has two integer ID columns. Each task first finds local components in one ID range,
    ``chunk_size`` edges at a time, which does most of the work if nearby nodes have similar IDs.
    With multiple chunks, the local components are then merged across chunks. The number of
    iterations is logarithmic in the length of the longest chain of local components.
    """
    materialized_df = materialize(edges_df.toDF("a", "b"))
    if materialized_df.count() <= chunk_size:
        components_df = _local_components(materialized_df.coalesce(1), chunk_size)
        return materialize(components_df.toDF("node", "component"))
    local_components_df = materialize(
        _local_components(materialized_df.orderBy("a"), chunk_size)
    )
    nodes_df = local_components_df.groupBy("node").agg(
        F.min("piece").alias("least_piece")
    )
    overlaps_df = join_aggregate(local_components_df, nodes_df, "node").filter(
        "piece > least_piece"
    )
    stars_df = _contract_to_stars(
        overlaps_df.selectExpr("piece AS node", "least_piece AS other").distinct()
    )
    labelled_df = nodes_df.join(
        stars_df.toDF("least_piece", "centre"), "least_piece", "left"
    )
    return labelled_df.selectExpr("node", "coalesce(centre, least_piece) AS component")


def _local_components(edges_df: DataFrame, chunk_size: int) -> DataFrame:
    """Label each ``node`` per edge chunk with the minimum ID in its local component (``piece``)."""

    # Nested functions are serialized with the task, so executors don't need this package installed.
    def read_chunk(batches: Iterator[pa.RecordBatch]) -> list[pa.RecordBatch]:
        chunk, num_edges = [], 0
        while num_edges < chunk_size and (batch := next(batches, None)) is not None:
            chunk.append(batch)
            num_edges += len(batch)
        return chunk

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := read_chunk(batches):
            endpoints = np.concatenate(
                pa.Table.from_batches(chunk).columns, dtype=np.int64
            )
            nodes, node_indices = np.unique(endpoints, return_inverse=True)
            src, dst = node_indices.reshape(2, -1)
            parent = np.arange(len(nodes))
            while (src != dst).any():
                np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
                while (parent[parent] != parent).any():
                    parent = parent[parent]
                src, dst = parent[src], parent[dst]
            yield pa.record_batch([nodes, nodes[parent]], names=["node", "piece"])

    return edges_df.mapInArrow(union_find, "node bigint, piece bigint")


def _contract_to_stars(edges_df: DataFrame) -> DataFrame:
    """Rewire edges (``node`` > ``other``) until each points to its component's minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and no node's adjacency list is
    collected in a single task.
    """
    edges_df = materialize(edges_df)
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = edges_df.groupBy(col("node").alias("other")).agg(
        F.min("other").alias("least")
    )
    joined_df = join_aggregate(edges_df, min_neighbour_df, "other", "left")
    return joined_df.selectExpr("node", "coalesce(least, other) AS other")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("other").alias("least"))
    edge_exprs = ("IF(other = least, node, other) AS node", "least AS other")
    return (
        join_aggregate(edges_df, min_neighbour_df, "node")
        .selectExpr(*edge_exprs)
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    return (
        edges_df.selectExpr("posexplode(array(other, node)) AS (is_greater, node)")
        .groupBy("node")
        .agg(
            F.sum("is_greater").alias("lesser_neighbours"),
            count("*").alias("neighbours"),
        )
        .filter("lesser_neighbours > 0 AND neighbours > 1")
        .isEmpty()
    )
