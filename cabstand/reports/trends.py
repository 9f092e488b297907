"""Revenue and demand trends. All windows run over time aggregates, never individual trips."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_from_unix_date, expr, hour, weekday

from cabstand.functions.amounts import decimal_sum, ratio
from cabstand.functions.times import (
    clock_seconds,
    seconds_to_timestamp,
    day_of,
    duration_seconds,
    year_and_month,
)
from cabstand.plans.staging import DEFAULT_YEARS, Years
from cabstand.sources.literals import service_calendar

_SECONDS_PER_DAY = 24 * 60 * 60
_SLOT_SECONDS = 10 * 60


def revenue_growth(fact_df: DataFrame) -> DataFrame:
    """Compute monthly revenue, year-to-date revenue and growth ratios for each service.

    The month-over-month and year-over-year ratios use calendar offsets, so a ratio is null if the
    comparison month has no trips.
    """
    monthly_df = fact_df.groupBy("service_type", *year_and_month()).agg(
        decimal_sum("total_amount").alias("revenue")
    )
    month_window = Window.partitionBy("service_type").orderBy(expr("year * 12 + month"))
    ytd_window = Window.partitionBy("service_type", "year").orderBy("month")

    def growth_ratio(months_ago: int) -> Column:
        prior_revenue = F.sum("revenue").over(
            month_window.rangeBetween(-months_ago, -months_ago)
        )
        return ratio(col("revenue"), prior_revenue)

    return monthly_df.select(
        "service_type",
        "year",
        "month",
        col("revenue").cast("double").alias("total_revenue"),
        F.sum("revenue").over(ytd_window).cast("double").alias("year_to_date"),
        growth_ratio(1).alias("month_ratio"),
        growth_ratio(12).alias("year_ratio"),
    )


def daily_revenue(fact_df: DataFrame, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Compute trips, revenue and its 7-day moving average per service for each day in ``years``."""
    daily_df = fact_df.groupBy("service_type", day_of().alias("pickup_date")).agg(
        count("*").alias("trips"), decimal_sum("total_amount").alias("revenue")
    )
    window = (
        Window.partitionBy("service_type").orderBy("pickup_date").rowsBetween(-6, 0)
    )
    return (
        service_calendar(fact_df.sparkSession, *years.days)
        .join(daily_df, ["service_type", "pickup_date"], "left")
        .fillna(0)
        .select(
            "service_type",
            "pickup_date",
            "trips",
            col("revenue").cast("double").alias("total_revenue"),
            ratio(F.sum("revenue").over(window), count("*").over(window)).alias(
                "avg_revenue_7d"
            ),
        )
    )


def weekday_hour_demand(fact_df: DataFrame) -> DataFrame:
    """Aggregate trips, passengers and speed by pickup zone, weekday (1 is Monday) and hour."""
    return fact_df.groupBy(
        "pickup_location_id",
        (weekday("pickup_datetime") + 1).alias("pickup_weekday"),
        hour("pickup_datetime").alias("pickup_hour"),
    ).agg(
        count("*").alias("trips"),
        F.sum("passenger_count").alias("passengers"),
        ratio(decimal_sum("trip_distance"), F.sum(duration_seconds()) / 3600).alias(
            "speed_mph"
        ),
    )


def peak_concurrency(fact_df: DataFrame) -> DataFrame:
    """Return peak concurrent trips per service and day, and when the peak was first reached.

    A trip is active over the half-open interval [pickup, dropoff). Trips are split at midnight, so
    each day has an independent running total that starts at zero, with at most one net change per
    second.

    Start and end events are repartitioned by ten-minute slot before aggregation, so a task's state
    is bounded by the seconds in its slots, regardless of the trip count. Each slot's local peak is
    then offset by the number of trips still active from the day's earlier slots.
    """
    intervals_df = fact_df.select(
        "service_type",
        clock_seconds("pickup_datetime").alias("start"),
        clock_seconds("dropoff_datetime").alias("stop"),
    )
    days_sql = f"sequence(floor(start / {_SECONDS_PER_DAY}), floor((stop - 1) / {_SECONDS_PER_DAY}))"
    start_sql = f"greatest(start - day * {_SECONDS_PER_DAY}, 0)"
    end_sql = f"least(stop - day * {_SECONDS_PER_DAY}, {_SECONDS_PER_DAY})"
    day_key = ("day", "service_type")
    slot_key = ("day", "service_type", "slot")
    # Without an explicit count, AQE would coalesce these partitions, which are far smaller on disk.
    num_partitions = int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    deltas_df = (
        intervals_df.selectExpr("*", f"explode({days_sql}) AS day")
        .selectExpr(
            *day_key, f"stack(2, {start_sql}, 1, {end_sql}, -1) AS (second, step)"
        )
        .withColumn("slot", expr(f"second DIV {_SLOT_SECONDS}"))
        .repartition(num_partitions, *slot_key)
        .groupBy(*slot_key, "second")
        .agg(F.sum("step").alias("step"))
    )
    running_total = F.sum("step").over(Window.partitionBy(*slot_key).orderBy("second"))
    slot_peaks_df = (
        deltas_df.withColumn("rise", running_total)
        .groupBy(*slot_key)
        .agg(F.sum("step").alias("step"), _first_peak("rise"))
        .select(*slot_key, "step", "peak.rise", "peak.second")
    )
    slot_offset = F.sum("step").over(
        Window.partitionBy(*day_key).orderBy("slot")
    ) - col("step")
    trip_date = date_from_unix_date(col("day").cast("int"))
    return (
        slot_peaks_df.withColumn("under_way", slot_offset + col("rise"))
        .groupBy(*day_key)
        .agg(_first_peak("under_way"))
        .select(
            "service_type",
            trip_date.alias("trip_date"),
            col("peak.under_way").alias("peak_trips"),
            seconds_to_timestamp(
                col("day") * _SECONDS_PER_DAY + col("peak.second")
            ).alias("peak_time"),
        )
    )


def _first_peak(value_col: str) -> Column:
    return expr(f"max(struct({value_col}, -second AS earliness, second))").alias("peak")
