"""Completeness audits: late-arriving records, load gaps and raw-to-fact reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_sub,
    expr,
    lit,
    map_filter,
    map_from_arrays,
    posexplode,
    when,
)

from cabstand.functions.file_names import file_month_number
from cabstand.functions.times import day_of, month_number, year_and_month
from cabstand.plans.fact import TRIP_KEY_BY_CARDINALITY
from cabstand.plans.staging import DEFAULT_YEARS, Years, is_valid_sql
from cabstand.services import SERVICE_NAMES
from cabstand.sources.literals import service_calendar


def late_rows_by_file(records: DataFrame) -> DataFrame:
    """Count each file's rows by how many months the pickup precedes the file's month."""
    file_key = ("service_type", "source_file")
    monthly_counts = records.groupBy(
        *file_key, month_number(day_of()).alias("pickup_month")
    ).count()
    return monthly_counts.select(
        *file_key,
        (file_month_number() - col("pickup_month")).alias("months_late"),
        col("count").alias("row_count"),
        (col("count") / F.sum("count").over(Window.partitionBy(*file_key))).alias(
            "file_share"
        ),
    )


def load_gaps(records: DataFrame, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Find ranges of consecutive days on which a service has no records, valid or invalid."""
    loaded_dates = records.select(
        "service_type", day_of().alias("pickup_date")
    ).distinct()
    missing_dates = service_calendar(records.sparkSession, *years.days).join(
        loaded_dates, loaded_dates.columns, "anti"
    )
    # Gaps and islands: the date minus its row number is constant across consecutive missing days.
    row_number = F.row_number().over(
        Window.partitionBy("service_type").orderBy("pickup_date")
    )
    return (
        missing_dates.withColumn("stretch", date_sub("pickup_date", row_number))
        .groupBy("service_type", "stretch")
        .agg(
            F.min("pickup_date").alias("first_day"),
            F.max("pickup_date").alias("last_day"),
            F.count("*").cast("int").alias("missing_days"),
        )
        .drop("stretch")
    )


def raw_to_fact_funnel(records: DataFrame, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Split raw row counts into rejected, duplicate and fact rows, by service and pickup month.

    A single pass counts each service's valid records per trip and rejected records per month.
    As in the fact table, a trip is attributed to the alphabetically first service that reports it.
    """
    services = sorted(SERVICE_NAMES)
    flagged_df = records.select(
        "*", expr(f"({is_valid_sql(years)}) IS TRUE").alias("is_valid")
    )
    valid_trip_key = (
        when(col("is_valid"), col(name)) for name in TRIP_KEY_BY_CARDINALITY
    )
    service_counts = array(
        *(count_if(col("service_type") == name) for name in services)
    )
    nonzero_counts = map_filter("counts", lambda _, count: count > 0)
    return (
        flagged_df.groupBy(*valid_trip_key, *year_and_month(), "is_valid")
        .agg(map_from_arrays(lit(services), service_counts).alias("counts"))
        .select("*", posexplode(nonzero_counts).alias("rank", "service_type", "n"))
        .groupBy("service_type", "year", "month")
        .agg(
            F.sum("n").alias("raw_rows"),
            expr("sum(IF(is_valid, 0, n))").alias("rejected_rows"),
            expr("count_if(is_valid AND rank = 0)").alias("fact_rows"),
        )
        .selectExpr(
            "* EXCEPT (fact_rows)",
            "raw_rows - rejected_rows - fact_rows AS duplicate_rows",
            "fact_rows",
        )
    )
