"""Streaming jobs that process all available data in a dataset folder and then stop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from cabstand.functions.amounts import exact_sum
from cabstand.lake.clean import LAKE_PARTITIONING, read_lake
from cabstand.loading.merge import read_merged_trips
from cabstand.loading.targets import read_target
from cabstand.operators.joins import union_all
from cabstand.plans.marts import MONTH_KEY
from cabstand.scratch import create_scratch_folder, working_folder
from cabstand.services import SERVICES
from cabstand.sinks.catalog import Database
from cabstand.sources.dataset import TABLE_SCHEMAS, read_csv_deliveries, read_input
from cabstand.sources.trips import to_canonical_schema
from cabstand.streaming import csv_quality, figures, loads
from cabstand.streaming.arrivals import (
    run_available_now,
    read_raw_stream,
    read_records_stream,
    read_table_stream,
)
from cabstand.warehouse.incremental import read_month_mart


def stream_merge_load(spark: SparkSession, folder: str) -> DataFrame:
    """Merge both services' incoming files into their insert-only tables, and return their union."""
    output_path = create_scratch_folder(spark, "stream_merge")
    run_available_now(
        *(
            loads.merge_stream(read_raw_stream(spark, folder, s), s, output_path)
            for s in SERVICES
        )
    )
    trips_df = union_all(
        to_canonical_schema(read_target(spark, output_path, s), s, "unique_row_id")
        for s in SERVICES
    )
    lineage_columns = ("service_type", "unique_row_id", "source_file")
    return trips_df.select(
        *lineage_columns, "pickup_datetime", "fare_amount", "total_amount"
    )


def stream_clean_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Stream cleaned trips into the lake, and return totals per partition."""
    lake_path = create_scratch_folder(spark, "stream_lake")
    run_available_now(loads.lake_stream(read_records_stream(spark, folder), lake_path))
    by_partition = read_lake(spark, lake_path).groupBy(*LAKE_PARTITIONING)
    return by_partition.agg(
        count("*").alias("row_count"),
        exact_sum("trip_distance").alias("total_distance"),
        exact_sum("total_amount").alias("revenue"),
    )


def stream_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the monthly revenue mart from incoming trips, and return its totals."""
    output_path = create_scratch_folder(spark, "stream_revenue")
    run_available_now(
        figures.month_revenue_stream(read_records_stream(spark, folder), output_path)
    )
    metric_columns = ("total_trips", "total_passengers", "total_fare", "total_revenue")
    return read_month_mart(spark, output_path).select(*MONTH_KEY, *metric_columns)


def stream_zone_hourly_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate incoming trips by zone and hour, and return the stored totals."""
    output_path = create_scratch_folder(spark, "stream_pickups")
    run_available_now(
        figures.hourly_pickups_stream(read_records_stream(spark, folder), output_path)
    )
    return figures.read_hourly_pickups(spark, output_path)


def stream_csv_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Validate incoming CSV lines, and return the counts per file."""
    output_path = create_scratch_folder(spark, "stream_quality")
    lines = read_table_stream(
        spark, f"{folder}/csv_lines.parquet", TABLE_SCHEMAS["csv_lines"]
    )
    run_available_now(
        csv_quality.quality_stream(
            lines, lambda: read_input(spark, folder, "csv_files"), output_path
        )
    )
    return csv_quality.read_counts(spark, output_path)
