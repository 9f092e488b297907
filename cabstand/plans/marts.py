"""Dashboard data marts, plus freshness and completeness summaries of the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cabstand.functions.amounts import rounded_mean, rounded_sum
from cabstand.functions.times import year_and_month
from cabstand.plans.dimensions import with_zone

MONTH_KEY = ("year", "month", "service_type")
MONTH_MART_SCHEMA = (
    "year int, month int, service_type string, total_trips bigint, total_passengers bigint,"
    " avg_distance_miles double, total_distance_miles double, avg_duration_minutes double,"
    " total_fare double, total_tips double, total_revenue double, avg_fare double, avg_total double"
)
MONTH_MART_CLUSTERING = ("service_type",)
ZONE_MART_CLUSTERING = ("service_type", "pickup_borough")

# Fact columns that each mart reads in addition to the trip key.
ZONE_MART_INPUTS = ("service_type", "total_amount", "fare_amount", "trip_distance")
MONTH_MART_INPUTS = (*ZONE_MART_INPUTS, "passenger_count", "tip_amount")


def build_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Aggregate trips, passengers, distance, duration and revenue by pickup month and service."""
    return (
        fact.filter("pickup_datetime IS NOT NULL")
        .groupBy(*year_and_month(), "service_type")
        .agg(
            count("*").alias("total_trips"),
            F.sum("passenger_count").alias("total_passengers"),
            rounded_mean("trip_distance").alias("avg_distance_miles"),
            rounded_sum("trip_distance").alias("total_distance_miles"),
            rounded_mean("trip_duration").alias("avg_duration_minutes"),
            rounded_sum("fare_amount").alias("total_fare"),
            rounded_sum("tip_amount").alias("total_tips"),
            rounded_sum("total_amount").alias("total_revenue"),
            rounded_mean("fare_amount").alias("avg_fare"),
            rounded_mean("total_amount").alias("avg_total"),
        )
    )


def build_zone_stats(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute pickup counts, averages and revenue by service and pickup zone.

    Zone names are joined after the aggregation, so high-volume zones do not skew the join.
    """
    group_keys = ["service_type", "pickup_location_id"]
    metrics = fact.groupBy(*group_keys).agg(
        count("*").alias("total_pickups"),
        rounded_mean("trip_distance").alias("avg_distance_miles"),
        rounded_mean("trip_duration").alias("avg_duration_minutes"),
        rounded_mean("fare_amount").alias("avg_fare"),
        rounded_sum("total_amount").alias("total_revenue"),
    )
    zone_columns = ["pickup_borough", "pickup_zone", "pickup_service_zone"]
    return with_zone(metrics, zones).select(
        *group_keys, *zone_columns, *metrics.columns[len(group_keys) :]
    )


def data_freshness(fact: DataFrame) -> DataFrame:
    """Return the latest pickup time and the trip count for each service."""
    return fact.groupBy("service_type").agg(
        F.max("pickup_datetime").alias("last_trip_date"),
        count("*").alias("total_trips"),
    )


def trips_per_month(fact: DataFrame) -> DataFrame:
    """Count trips, grouped and sorted by pickup month and service.

    A low monthly count suggests an incomplete load.
    """
    counts = fact.groupBy(*year_and_month(), "service_type").agg(
        count("*").alias("trips")
    )
    return counts.orderBy(*MONTH_KEY)
