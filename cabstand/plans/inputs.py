"""Readers for the fact and dimension tables used by reports.

The input folder is either a built warehouse, whose tables are scanned directly, or a raw dataset,
from which the tables are derived on the fly.
"""

from pyspark.sql import DataFrame, SparkSession

from cabstand import filesystem
from cabstand.plans.dimensions import dim_payment_type, dim_zones
from cabstand.plans.fact import TRIP_KEY, distinct_trips
from cabstand.plans.sql import build_lookup_models, build_trip_models
from cabstand.plans.staging import (
    DEFAULT_YEARS,
    Years,
    lightly_typed_sql,
    valid_records,
)
from cabstand.services import SERVICES
from cabstand.sources.lookups import LOOKUP_SCHEMAS, read_lookup
from cabstand.sources.trips import read_raw, read_records


def read_valid_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw records that pass the staging rules, including duplicates."""
    return valid_records(read_records(spark, folder))


def read_trips(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Read the fact table's trip key, duration and ``columns``, with amounts as doubles."""
    if _is_warehouse(spark, folder):
        fact = _read_mart_table(spark, folder, "fact_trips")
        return fact.selectExpr(
            *TRIP_KEY, "trip_duration", *map(lightly_typed_sql, columns)
        )
    return distinct_trips(read_valid_records(spark, folder), *columns)


def read_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Read the zone dimension."""
    if _is_warehouse(spark, folder):
        return _read_mart_table(spark, folder, "dim_zones")
    return dim_zones(read_lookup(spark, folder, "zone_lookup"))


def read_payment_types(spark: SparkSession, folder: str) -> DataFrame:
    """Read the payment type dimension."""
    if _is_warehouse(spark, folder):
        return _read_mart_table(spark, folder, "dim_payment_type")
    return dim_payment_type(read_lookup(spark, folder, "payment_lookup"))


def read_models(
    spark: SparkSession, folder: str, lookup_folder: str, years: Years = DEFAULT_YEARS
) -> dict[str, DataFrame]:
    """Return a warehouse's tables, or all models built from raw data and lookups, keyed by name."""
    if _is_warehouse(spark, folder):
        tables = filesystem.find(spark, f"{folder}/marts", "[^_.]*")
        return {table: _read_mart_table(spark, folder, table) for table in tables}
    models = build_trip_models(
        {service: read_raw(spark, folder, service) for service in SERVICES}, years
    )
    lookups = (read_lookup(spark, lookup_folder, name) for name in LOOKUP_SCHEMAS)
    return models | build_lookup_models(models["fact_trips"], *lookups)


def _is_warehouse(spark: SparkSession, folder: str) -> bool:
    return filesystem.exists(spark, f"{folder}/marts/fact_trips")


def _read_mart_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/marts/{table}")
