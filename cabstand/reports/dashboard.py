"""Dashboard reports that break down the fact table by its dimensions.

Each summary aggregates by ID before joining the dimension names, so hot keys such as a busy zone
or a common code are reduced to a few rows and cannot skew the join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    grouping_id,
    row_number,
    year,
    zeroifnull,
)

from cabstand.functions.amounts import decimal_sum, exact_sum, ratio
from cabstand.functions.codes import vendor_name
from cabstand.plans.dimensions import with_zone
from cabstand.plans.fact import TRIP_KEY


def denormalize_trips(
    fact: DataFrame, zones: DataFrame, payment_types: DataFrame, rate_codes: DataFrame
) -> DataFrame:
    """Return one row per trip with its dimension attributes, which are null for unmatched IDs.

    The vendor name is derived from the ID, which avoids building and joining the vendor dimension.
    """
    return (
        with_zone(with_zone(fact, zones, "pickup"), zones, "dropoff")
        .join(payment_types, "payment_type_id", "left")
        .join(rate_codes, "rate_code_id", "left")
        .select(
            *TRIP_KEY,
            "service_type",
            col("total_amount").cast("double"),
            vendor_name().alias("vendor_name"),
            "pickup_borough",
            "pickup_zone",
            "dropoff_borough",
            "dropoff_zone",
            "payment_type_description",
            "rate_code_group",
        )
    )


def overview(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Return summary metrics by year, service and pickup borough, with all subtotals.

    ``rollup_level`` is a bitmask of the rolled-up columns: 4 = year, 2 = service, 1 = borough.
    """
    measures = ("total_amount", "fare_amount", "trip_distance")
    zone_totals = fact.groupBy(
        year("pickup_datetime").alias("year"), "service_type", "pickup_location_id"
    ).agg(
        count("*").alias("trips"), *(decimal_sum(name).alias(name) for name in measures)
    )
    return (
        with_zone(zone_totals, zones)
        .cube("year", "service_type", "pickup_borough")
        .agg(
            grouping_id().cast("int").alias("rollup_level"),
            F.sum("trips").alias("total_trips"),
            F.sum("total_amount").cast("double").alias("total_revenue"),
            ratio(F.sum("fare_amount"), F.sum("trips")).alias("avg_fare"),
            ratio(F.sum("trip_distance"), F.sum("trips")).alias("avg_distance_miles"),
        )
        .selectExpr("rollup_level", "* EXCEPT (rollup_level)")
    )


def top_pickup_zones(fact: DataFrame, zones: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top pickup zones by revenue per service and borough, with their revenue share."""
    zone_totals = fact.groupBy("service_type", "pickup_location_id").agg(
        count("*").alias("total_pickups"), decimal_sum("total_amount").alias("revenue")
    )
    borough_window = Window.partitionBy("service_type", "pickup_borough")
    rank = row_number().over(
        borough_window.orderBy(desc("revenue"), "pickup_location_id")
    )
    return (
        with_zone(zone_totals, zones)
        .select(
            "service_type",
            "pickup_location_id",
            "pickup_borough",
            "pickup_zone",
            rank.alias("zone_rank"),
            "total_pickups",
            col("revenue").cast("double").alias("total_revenue"),
            ratio(col("revenue"), F.sum("revenue").over(borough_window)).alias(
                "revenue_share"
            ),
        )
        .filter(col("zone_rank") <= top_n)
    )


def payment_mix(fact: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Return trip count, trip share, revenue and tip rate per service and payment type."""
    total_tips = zeroifnull(decimal_sum("tip_amount"))
    totals = fact.groupBy("service_type", "payment_type_id").agg(
        count("*").alias("trips"),
        exact_sum("total_amount").alias("total_revenue"),
        ratio(total_tips, decimal_sum("fare_amount")).alias("tip_rate"),
    )
    service_trips = F.sum("trips").over(Window.partitionBy("service_type"))
    return totals.join(payment_types, "payment_type_id", "left").select(
        "service_type",
        "payment_type_id",
        "payment_type_description",
        "trips",
        ratio(col("trips"), service_trips).alias("trip_share"),
        "total_revenue",
        "tip_rate",
    )


def rate_code_revenue(fact: DataFrame, rate_codes: DataFrame) -> DataFrame:
    """Return trip count and revenue per rate code, including unused and unknown codes."""
    totals = fact.groupBy("rate_code_id").agg(
        count("*").alias("trips"), exact_sum("total_amount").alias("total_revenue")
    )
    return rate_codes.join(totals, "rate_code_id", "full").fillna(
        0, ["trips", "total_revenue"]
    )
