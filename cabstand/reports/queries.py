"""Report queries over a dataset folder. Each derives only the fact columns it needs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cabstand.plans.dimensions import dim_rate_code
from cabstand.plans.fact import TRIP_KEY
from cabstand.plans.inputs import (
    read_payment_types,
    read_trips,
    read_valid_records,
    read_zones,
)
from cabstand.reports import dashboard, estimates, routes, trends
from cabstand.sinks.parquet import write_scratch_table
from cabstand.sources.trips import read_records

_REVENUE = ("service_type", "total_amount")


def trips_star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return every trip enriched with the names from all four dimensions."""
    fact_df = read_trips(spark, folder, *_REVENUE, "rate_code_id", "payment_type_id")
    zones_df = read_zones(spark, folder)
    payment_types_df = read_payment_types(spark, folder)
    return dashboard.denormalize_trips(
        fact_df, zones_df, payment_types_df, dim_rate_code(spark)
    )


def dashboard_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary metrics for every combination of year, service and borough."""
    fact_df = read_trips(spark, folder, *_REVENUE, "fare_amount", "trip_distance")
    return dashboard.overview(fact_df, read_zones(spark, folder))


def top_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five pickup zones by revenue for each service and borough."""
    fact_df = read_trips(spark, folder, *_REVENUE)
    return dashboard.top_pickup_zones(fact_df, read_zones(spark, folder))


def payment_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Write the payment type dimension and report trips and tips by service and payment type."""
    payment_types_df = write_scratch_table(
        read_payment_types(spark, folder), "dim_payment_type"
    )
    fact_df = read_trips(
        spark, folder, *_REVENUE, "fare_amount", "tip_amount", "payment_type_id"
    )
    return dashboard.payment_mix(fact_df, payment_types_df)


def rate_code_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rate code dimension and report trips and revenue by rate code."""
    rate_codes_df = write_scratch_table(
        dim_rate_code(spark).coalesce(1), "dim_rate_code"
    )
    fact_df = read_trips(spark, folder, "total_amount", "rate_code_id")
    return dashboard.rate_code_revenue(fact_df, rate_codes_df)


def revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly revenue with month-over-month and year-over-year ratios."""
    return trends.revenue_growth(read_trips(spark, folder, *_REVENUE))


def daily_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return a gap-filled daily time series of trips and revenue per service."""
    return trends.daily_revenue(read_trips(spark, folder, *_REVENUE))


def weekday_hour_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate demand and speed by pickup zone, weekday and hour."""
    return trends.weekday_hour_demand(
        read_trips(spark, folder, "trip_distance", "passenger_count")
    )


def peak_concurrent_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Compute peak concurrent trips per day, a lower bound on the active fleet size."""
    return trends.peak_concurrency(read_trips(spark, folder, "service_type"))


def route_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the origin-destination matrix with median and 90th percentile travel times."""
    return routes.route_matrix(read_trips(spark, folder, "total_amount"))


def route_fare_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return fares that pass staging validation but are high outliers for their route."""
    return routes.fare_outliers(
        read_trips(spark, folder, "service_type", "fare_amount")
    )


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score zones by PageRank over the trip-weighted route graph."""
    return routes.flow_rank(read_trips(spark, folder))


def zone_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute shortest travel times between zones, including pairs with no direct trip."""
    return routes.travel_times(read_trips(spark, folder))


def approx_distinct_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct trips per file and service to measure duplication before merging."""
    return estimates.distinct_trips_per_file(read_records(spark, folder))


def approx_fare_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate fare quantiles of the valid records per service and pickup zone."""
    return estimates.fare_quantiles(read_valid_records(spark, folder))


def approx_busiest_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which routes account for at least 0.2% of a service's valid records."""
    return estimates.busiest_routes(read_valid_records(spark, folder))


def stratified_trip_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic 5% trip sample for notebooks, stratified by service and month."""
    sample_df = estimates.monthly_sample(
        read_trips(spark, folder, *_REVENUE, "trip_distance")
    )
    measure_cols = [
        col(name).cast("double") for name in ("trip_distance", "total_amount")
    ]
    return sample_df.select(*TRIP_KEY, "service_type", *measure_cols)
