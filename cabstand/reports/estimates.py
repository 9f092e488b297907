"""Low-cost estimates for large tables that shuffle fixed-size summaries instead of rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    percentile_approx,
    xxhash64,
)

from cabstand.functions.times import month_start
from cabstand.operators.sampling import stratified_sample
from cabstand.plans.fact import ROUTE_KEY, TRIP_KEY

# 2^15 HLL registers give a standard error of 0.6%. Quantile rank error is at most 1/2000.
_SKETCH_BITS = 15
_QUANTILE_ACCURACY = 2000


def distinct_trips_per_file(records: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct trip count per file and per service.

    Service totals use the file name 'all'. They merge the per-file HyperLogLog sketches, so the
    records are scanned only once.
    """
    # xxhash64 skips nulls, so include null flags to distinguish which columns are null.
    trip_hash = xxhash64(*TRIP_KEY, *map(isnull, TRIP_KEY))
    file_sketches = records.groupBy("service_type", "source_file").agg(
        count("*").alias("row_count"),
        hll_sketch_agg(trip_hash, _SKETCH_BITS).alias("sketch"),
    )
    return (
        file_sketches.withColumn(
            "source_file", explode(array("source_file", lit("all")))
        )
        .groupBy("service_type", "source_file")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_trips"),
        )
    )


def fare_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile fares per service and pickup zone."""
    quantiles = {"fare_p50": 0.5, "fare_p90": 0.9, "fare_p99": 0.99}
    fare = col("fare_amount").cast("double")
    estimates = percentile_approx(fare, list(quantiles.values()), _QUANTILE_ACCURACY)
    return trips.groupBy("service_type", "pickup_location_id").agg(
        count("*").alias("trips"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles))
    )


def busiest_routes(trips: DataFrame, share_denominator: int = 500) -> DataFrame:
    """Return routes with at least ``1 / share_denominator`` of their service's trips.

    Each task's partial counts per route are already small, so exact counts cost nothing extra.
    """
    route_counts = trips.groupBy("service_type", *ROUTE_KEY).agg(
        count("*").alias("estimated_trips")
    )
    service_counts = route_counts.groupBy("service_type").agg(
        F.sum("estimated_trips").alias("service_trips")
    )
    joined = route_counts.join(broadcast(service_counts), "service_type")
    return joined.filter(
        col("estimated_trips") * share_denominator >= col("service_trips")
    )


def monthly_sample(fact: DataFrame, fraction: float = 0.05, seed: int = 0) -> DataFrame:
    """Return a deterministic sample stratified by service and month.

    Every stratum is sampled at the same fraction and contributes at least one trip.
    """
    strata = [col("service_type"), month_start().alias("month")]
    return stratified_sample(fact, strata, TRIP_KEY, fraction, seed)
