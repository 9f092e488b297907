"""Standardize and clean a year of trips and load them into the lake.

The lake has looser validation rules than staging and is not deduplicated, so its metrics
intentionally differ from those in the marts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cabstand.functions.file_names import expected_file_prefix
from cabstand.functions.times import within_years_sql
from cabstand.services import SERVICE_NAMES, service_named
from cabstand.sinks.parquet import cluster_for_write
from cabstand.sinks.swap import finish_pending_swap, read_current
from cabstand.sources.trips import read_raw, unite

LAKE_YEAR = 2020
LAKE_PARTITIONING = ("year", "month", "service_type")

# Lake column -> (data type, source expression over the canonical schema).
_COLUMNS = {
    "vendor_id": ("bigint", "vendor_id"),
    "pickup_datetime": ("timestamp_ntz", "pickup_datetime"),
    "dropoff_datetime": ("timestamp_ntz", "dropoff_datetime"),
    "ratecode_id": ("int", "rate_code_id"),
    "passenger_count": ("int", "passenger_count"),
    "trip_distance": ("double", "trip_distance"),
    "pulocationid": ("bigint", "pickup_location_id"),
    "dolocationid": ("bigint", "dropoff_location_id"),
    "fare_amount": ("double", "fare_amount"),
    "total_amount": ("double", "total_amount"),
    "payment_type": ("int", "payment_type"),
    "service_type": ("string", "service_type"),
    "year": ("int", "year(pickup_datetime)"),
    "month": ("int", "month(pickup_datetime)"),
    "source_file": ("string", "source_file"),
}


def lake_schema() -> StructType:
    """Return the lake schema. ``source_file`` is stored so a single file's rows can be replaced."""
    return StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, (dtype, _) in _COLUMNS.items())
    )


def standardize(records: DataFrame) -> DataFrame:
    """Cast canonical records to the lake schema, deriving year and month from the pickup time."""
    return records.selectExpr(
        *(
            f"try_cast({expr} AS {dtype}) AS {name}"
            for name, (dtype, expr) in _COLUMNS.items()
        )
    )


def clean_trips(records: DataFrame, year: int = LAKE_YEAR) -> DataFrame:
    """Return valid, standardized trips whose source file and pickup time are both in ``year``."""
    valid_df = (
        records.filter(
            col("source_file").startswith(expected_file_prefix(f"{year:04d}-"))
        )
        .filter(within_years_sql("pickup_datetime", year, year))
        .filter("trip_distance > 0 AND fare_amount >= 0 AND has_passengers")
        .filter("dropoff_datetime >= pickup_datetime")
    )
    return standardize(valid_df)


def append_year(
    spark: SparkSession,
    source: str,
    lake_path: str,
    year: int = LAKE_YEAR,
    services: Sequence[str] = SERVICE_NAMES,
) -> DataFrame:
    """Clean a year of raw trips from ``source``, append them to ``lake_path``, and return the lake.

    All months and services are appended in one write. This is not idempotent: a rerun duplicates
    the rows. Use :func:`cabstand.lake.upkeep.reload_file` for a redelivered file.
    """
    raw = {
        service: read_raw(spark, source, service)
        for service in map(service_named, services)
    }
    finish_pending_swap(spark, lake_path, LAKE_PARTITIONING)
    df = cluster_for_write(
        clean_trips(unite(raw), year), LAKE_PARTITIONING, sort_by=["source_file"]
    )
    df.write.parquet(lake_path, "append", list(LAKE_PARTITIONING))
    return read_lake(spark, lake_path)


def read_lake(
    spark: SparkSession, lake_path: str, with_source_file: bool = False
) -> DataFrame:
    """Read the lake, including partition columns, from a folder or object store URI."""
    df = read_current(spark, lake_path, lake_schema(), LAKE_PARTITIONING)
    return df if with_source_file else df.drop("source_file")
