"""Statistics and graph analysis for routes, the ordered pairs of pickup and dropoff zones."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cabstand.functions.amounts import exact
from cabstand.operators.joins import join_aggregate
from cabstand.operators.pagerank import pagerank
from cabstand.operators.ranks import (
    LOWER_QUARTILE,
    MEDIAN,
    UPPER_QUARTILE,
    exact_quantiles,
)
from cabstand.operators.shortest_paths import shortest_paths
from cabstand.plans.fact import ROUTE_KEY, TRIP_KEY
from cabstand.scratch import materialize


def route_matrix(fact_df: DataFrame) -> DataFrame:
    """Compute trips, revenue, and exact median and p90 duration in minutes for each route."""
    quantiles = {"median_minutes": MEDIAN, "p90_minutes": Fraction(9, 10)}
    routes_df = exact_quantiles(
        fact_df, ROUTE_KEY, "trip_duration", quantiles, sums=["total_amount"]
    )
    return routes_df.selectExpr(
        *ROUTE_KEY,
        "row_count AS trips",
        "double(total_amount) AS total_revenue",
        *quantiles
    )


def fare_outliers(fact_df: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return trips whose fare exceeds ``Q3 + iqr_multiplier * IQR`` for their route."""
    quartiles = {"q1": LOWER_QUARTILE, "q3": UPPER_QUARTILE}
    fare_limit = (exact("q3") + iqr_multiplier * (exact("q3") - exact("q1"))).cast(
        "double"
    )
    limits_df = exact_quantiles(fact_df, ROUTE_KEY, "fare_amount", quartiles).select(
        *ROUTE_KEY,
        fare_limit.alias("fare_limit"),
        col("row_count").alias("route_trips")
    )
    fares_df = fact_df.withColumn("fare_amount", col("fare_amount").cast("double"))
    outliers_df = join_aggregate(fares_df, limits_df, ROUTE_KEY).filter(
        "fare_amount > fare_limit"
    )
    return outliers_df.select(
        *TRIP_KEY, "service_type", "fare_amount", "fare_limit", "route_trips"
    )


def flow_rank(fact_df: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute trip-weighted PageRank per zone to model the long-run distribution of vehicles."""
    return pagerank(fact_df.groupBy(*ROUTE_KEY).count(), damping).toDF(
        "location_id", "score"
    )


def travel_times(fact_df: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths between zones, weighted by median duration in minutes."""
    interzone_df = fact_df.filter("pickup_location_id <> dropoff_location_id")
    medians_df = exact_quantiles(
        interzone_df, ROUTE_KEY, "trip_duration", {"minutes": MEDIAN}
    )
    keys = ["from_location_id", "to_location_id"]
    edges_df = materialize(
        medians_df.select(*ROUTE_KEY, "minutes").toDF(*keys, "direct_minutes")
    )
    return (
        shortest_paths(edges_df)
        .toDF(*keys, "best_minutes", "legs")
        .join(edges_df, keys, "left")
    )
