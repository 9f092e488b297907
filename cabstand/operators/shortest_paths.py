"""All-pairs shortest paths in a directed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.scratch import materialize

# Path cost is encoded as length * _HOP_RANGE + hops, so a single integer minimum finds the
# shortest path and breaks ties by fewest hops.
_HOP_RANGE = 2**24


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest path's ``length`` and ``hops`` per ``source`` and reachable ``target``.

    Ties are broken by fewest hops, and paths from a node to itself are excluded. ``edges`` has one
    (source, target, length) row per ordered pair of distinct nodes, with a non-negative integer
    length. Each iteration extends the shortest paths of exactly h hops by all known shortest
    paths, doubling h, so paths of up to n hops take log n iterations.
    """
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    direct_paths_df = edges.toDF("source", "target", "length")
    shortest_df = materialize(
        direct_paths_df.selectExpr(
            "source", "target", f"length * {_HOP_RANGE}L + 1 AS cost"
        )
    )
    hops = 1
    while not (
        frontier_df := shortest_df.filter(f"cost % {_HOP_RANGE} = {hops}")
    ).isEmpty():
        # The join fans out, so repartition by source even when the input is small.
        extended_df = (
            frontier_df.toDF("source", "via", "head_cost")
            .repartition(num_partitions, "source")
            .join(shortest_df.toDF("via", "target", "tail_cost"), "via")
            .filter("source <> target")
            .selectExpr("source", "target", "head_cost + tail_cost AS cost")
        )
        grouped_paths = shortest_df.union(extended_df).groupBy("source", "target")
        shortest_df = materialize(grouped_paths.agg(F.min("cost").alias("cost")))
        hops *= 2
    return shortest_df.selectExpr(
        "source",
        "target",
        f"cost DIV {_HOP_RANGE} AS length",
        f"int(cost % {_HOP_RANGE}) AS hops",
    )
