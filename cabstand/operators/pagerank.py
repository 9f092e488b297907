"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from cabstand.operators.joins import join_aggregate, union_all
from cabstand.scratch import materialize

_STEPS_PER_PASS = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute a ``score`` per ``node`` from (source, target, weight) edges; scores sum to 1.

    Dangling nodes distribute their score evenly to all nodes. Both that and teleportation are
    routed through a virtual node, so each iteration is a single join and sum that needs no global
    total from the previous one. Each job runs several iterations, until the last one changes the
    scores by less than ``tolerance`` in L1 norm.
    """
    if not 0 < damping < 1:
        raise ValueError("the damping must lie between 0 and 1")
    edges = materialize(edges.toDF("source", "target", "weight"))
    nodes_df = materialize(_out_weights(edges))
    num_nodes = nodes_df.count()
    scores_df = nodes_df.select(
        array("node").alias("state"), lit(1 / max(num_nodes, 1)).alias("score")
    )
    transitions_df = materialize(_moves(edges, nodes_df, max(num_nodes, 1), damping))
    delta = total_score = 1.0
    while num_nodes and delta > tolerance:
        current_df = scores_df.select("state", "score")
        for _ in range(_STEPS_PER_PASS):
            previous_df = current_df
            current_df = _propagate_scores(current_df, transitions_df)
        scores_df = materialize(
            current_df.join(previous_df.toDF("state", "previous"), "state", "left")
        )
        node_scores_df = scores_df.filter("size(state) = 1")
        delta, total_score = node_scores_df.selectExpr(
            "sum(abs(score - previous))", "sum(score)"
        ).first()
    return scores_df.select(
        explode("state").alias("node"), (col("score") / total_score).alias("score")
    )


def _out_weights(edges: DataFrame) -> DataFrame:
    endpoints_df = edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (node, weight)"
    )
    return endpoints_df.groupBy("node").agg(F.sum("weight").alias("out_weight"))


def _moves(
    edges: DataFrame, nodes_df: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Build the state transition probabilities. A node is ``[id]``; the virtual node is ``[]``.

    The virtual node has a self-loop to keep its score from oscillating.
    """
    damping_sql = f"{damping!r}D"
    teleport_sql = f"{1 - damping!r}D"
    weighted_df = join_aggregate(edges, nodes_df, col("source") == col("node"))
    transition_dfs = [
        weighted_df.selectExpr(
            "array(source)", "array(target)", f"{damping_sql} * weight / out_weight"
        ),
        nodes_df.selectExpr(
            "array(node)", "array()", f"IF(out_weight IS NULL, 1D, {teleport_sql})"
        ),
        nodes_df.selectExpr("array()", "array(node)", f"{damping / num_nodes!r}D"),
        nodes_df.limit(1).selectExpr("array()", "array()", teleport_sql),
    ]
    return union_all(df.toDF("state", "next_state", "chance") for df in transition_dfs)


def _propagate_scores(scores_df: DataFrame, transitions_df: DataFrame) -> DataFrame:
    new_score = F.sum(col("score") * col("chance")).alias("score")
    return (
        transitions_df.join(scores_df, "state")
        .groupBy(col("next_state").alias("state"))
        .agg(new_score)
    )
