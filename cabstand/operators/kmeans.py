"""Deterministic weighted k-means with no empty clusters.

MLlib's k-means ignores weights during initialization, which wastes centroids on noisy, low-weight
points, and it may return fewer clusters than requested.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from cabstand.scratch import materialize

Centroid = list[float]

_DISTANCE_TOLERANCE = 1e-12


def weighted_kmeans(
    df: DataFrame, features_col: str, weight_col: str, clusters: int
) -> DataFrame:
    """Cluster rows by the ``features_col`` array, adding ``cluster_id`` and ``centre_distance``.

    Runs Lloyd's algorithm to convergence, so each centroid is the weighted mean of its points and
    each point is assigned to its nearest centroid. Missing centroids, at initialization or after a
    cluster becomes empty, are seeded at the point with the highest weighted squared error. Fewer
    clusters are returned only if there are too few distinct points. Only centroids are collected
    to the driver.
    """
    if clusters < 1:
        raise ValueError("at least one cluster is needed")
    df = materialize(df)
    centroids = [
        row[features_col] for row in df.orderBy(desc(weight_col), features_col).take(1)
    ]
    while centroids:
        while len(centroids) < clusters and (
            seed_point := _find_highest_cost_point(
                df, features_col, weight_col, centroids
            )
        ):
            centroids.append(seed_point)
        new_centroids = _compute_centroids(
            _assign_clusters(df, features_col, centroids), features_col, weight_col
        )
        if (
            len(new_centroids) == len(centroids)
            and max(map(math.dist, new_centroids, centroids)) < _DISTANCE_TOLERANCE
        ):
            break
        centroids = new_centroids
    return _assign_clusters(df, features_col, centroids)


def _assign_clusters(
    df: DataFrame, features_col: str, centroids: Sequence[Centroid]
) -> DataFrame:
    centroids_sql = f"from_json('{list(centroids)}', 'array<array<double>>')"
    squared_diffs_sql = f"zip_with({features_col}, centre, (x, c) -> (x - c) * (x - c))"
    distance_sql = (
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square))"
    )
    nearest_sql = f"array_min(transform({centroids_sql}, (centre, id) -> struct({distance_sql} AS distance, id)))"
    return df.selectExpr("*", f"{nearest_sql} AS nearest").selectExpr(
        *df.columns, "nearest.id AS cluster_id", "nearest.distance AS centre_distance"
    )


def _find_highest_cost_point(
    df: DataFrame, features_col: str, weight_col: str, centroids: Sequence[Centroid]
) -> Centroid | None:
    candidates_df = _assign_clusters(df, features_col, centroids).filter(
        col("centre_distance") > _DISTANCE_TOLERANCE
    )
    max_cost_row = candidates_df.orderBy(
        expr(f"{weight_col} * pow(centre_distance, 2)").desc(), features_col
    ).first()
    return max_cost_row[features_col] if max_cost_row else None


def _compute_centroids(
    assigned_df: DataFrame, features_col: str, weight_col: str
) -> list[Centroid]:
    coordinates_df = (
        assigned_df.selectExpr(
            "cluster_id", weight_col, f"posexplode({features_col}) AS (axis, x)"
        )
        .groupBy("cluster_id", "axis")
        .agg(expr(f"sum({weight_col} * x) / sum({weight_col})"))
    )
    centroids: dict[int, Centroid] = {}
    for cluster_id, _, mean in sorted(coordinates_df.collect()):
        centroids.setdefault(cluster_id, []).append(mean)
    return list(centroids.values())
