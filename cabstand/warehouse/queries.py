"""Warehouse jobs that read a dataset folder and write their tables to scratch storage."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, lit, try_divide

from cabstand.operators.joins import union_all
from cabstand.plans.inputs import read_valid_records
from cabstand.plans.staging import DEFAULT_YEARS, Years
from cabstand.scratch import create_scratch_folder, unique_name
from cabstand.services import SERVICE_NAMES, SERVICES, YELLOW, Service
from cabstand.session import map_concurrently
from cabstand.sinks.catalog import Database
from cabstand.sources.dataset import read_csv_deliveries
from cabstand.sources.literals import inline_table
from cabstand.sources.months import monthly_files
from cabstand.sources.trips import read_raw, split_by_file_month
from cabstand.warehouse import external, incremental
from cabstand.warehouse.build import build_from_csv, build_from_parquet
from cabstand.warehouse.layouts import LAYOUTS, RawTable, measure_scan
from cabstand.warehouse.star_schema import StarSchema

_ONE_MONTH_RANGE = (date(2019, 6, 1), date(2019, 6, 30))
_NINETEEN_MONTH_RANGE = (date(2019, 6, 1), date(2020, 12, 31))


def build_star_schema(
    spark: SparkSession, folder: str, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Build and publish the star schema, and list its ten models with their row counts."""
    return _build_temp_star_schema(spark, folder, years).inventory()


def quality_report(
    spark: SparkSession, folder: str, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Build the star schema and run all data quality checks on the published models."""
    return _build_temp_star_schema(spark, folder, years).test()


def day_partitioned_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write both services' raw trips partitioned by pickup date, and list the partitions, largest first."""
    database = Database.scratch(spark, "layouts")

    def write_partitioned_table(service: Service) -> DataFrame:
        raw_df = read_raw(spark, folder, service)
        return RawTable.store(
            database, raw_df, service, "partitioned"
        ).partition_stats()

    return union_all(
        map_concurrently(spark, write_partitioned_table, SERVICES)
    ).orderBy(desc("total_rows"))


def vendors_in_date_range(
    spark: SparkSession, folder: str, date_range: tuple[date, date] = _ONE_MONTH_RANGE
) -> DataFrame:
    """List the yellow vendors active in a date range, from both a plain and a day-partitioned table."""
    return union_all(
        table.vendors(*date_range).select(
            lit(table.layout).alias("layout"), "vendor_id"
        )
        for table in _write_yellow_tables(spark, folder, ["plain", "partitioned"])
    )


def clustered_vendor_count(
    spark: SparkSession,
    folder: str,
    vendor: int = 1,
    date_range: tuple[date, date] = _NINETEEN_MONTH_RANGE,
) -> DataFrame:
    """Count one vendor's yellow trips in a date range, in both a partitioned and a clustered table."""
    return union_all(
        table.vendor_trips(vendor, *date_range).agg(
            lit(table.layout).alias("layout"), count("*").alias("trips")
        )
        for table in _write_yellow_tables(spark, folder, ["partitioned", "clustered"])
    )


def layout_scan_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the scan cost of the two vendor queries on each layout of the yellow trips.

    Partitioning reduces the files opened. Clustering reduces the files and bytes fetched once a
    daily partition spans several files or row groups, and reduces the rows read once a partition
    exceeds one Parquet page of 20,000 rows.
    """
    costs = []
    for table in _write_yellow_tables(spark, folder, LAYOUTS):
        _, full_scan_cost = measure_scan(table.database.read(table.name).select())
        for query_name, date_range, vendor in (
            ("vendors_in_date_range", _ONE_MONTH_RANGE, None),
            ("vendor_trip_count", _NINETEEN_MONTH_RANGE, 1),
        ):
            filtered_df = (
                table.between(*date_range)
                if vendor is None
                else table.vendor_trips(vendor, *date_range)
            )
            row_count, cost = measure_scan(filtered_df.select("vendorid"))
            fetch_estimate = table.vendor_bytes(*date_range, vendor)
            costs.append(
                (
                    query_name,
                    table.layout,
                    *full_scan_cost,
                    *cost,
                    *fetch_estimate,
                    row_count,
                )
            )
    schema = (
        "query string, layout string, table_files bigint, table_bytes bigint, table_rows bigint,"
        " files_read bigint, bytes_in_files_read bigint, rows_read bigint,"
        " files_fetched bigint, bytes_fetched bigint, rows_matched bigint"
    )
    rows_read_ratio = try_divide("rows_read", "table_rows")
    return inline_table(spark, costs, schema).withColumn(
        "share_of_rows_read", rows_read_ratio
    )


def fact_incremental_merge(
    spark: SparkSession, folder: str, cutoff_month: str = "2019-12"
) -> DataFrame:
    """Build the fact table from files through ``cutoff_month``, upsert the rest, and report the changes."""
    output_path = create_scratch_folder(spark, "incremental")
    initial_df, incremental_df = split_by_file_month(
        read_valid_records(spark, folder), cutoff_month
    )
    incremental.merge_into_fact(initial_df, output_path)
    return incremental.summarize_fact_changes(
        incremental.merge_into_fact(incremental_df, output_path)
    )


def mart_incremental_refresh(
    spark: SparkSession, folder: str, cutoff_month: str = "2020-09"
) -> DataFrame:
    """Build the mart from files through ``cutoff_month``, refresh it with the rest, and list the changes."""
    output_path = create_scratch_folder(spark, "incremental")
    for valid_df in split_by_file_month(
        read_valid_records(spark, folder), cutoff_month
    ):
        fact_update = incremental.merge_into_slim_fact(valid_df, output_path)
        mart_update = incremental.refresh_month_mart(fact_update, output_path)
    return incremental.get_mart_changes(mart_update)


def _create_temp_star_schema(spark: SparkSession) -> StarSchema:
    return StarSchema(
        spark, unique_name("trips"), create_scratch_folder(spark, "warehouse")
    )


def _build_temp_star_schema(
    spark: SparkSession, folder: str, years: Years
) -> StarSchema:
    star = _create_temp_star_schema(spark)
    build_from_parquet(star, folder, folder, years)
    return star


def _write_yellow_tables(
    spark: SparkSession, folder: str, layouts: Iterable[str]
) -> list[RawTable]:
    database = Database.scratch(spark, "layouts")
    raw_df = read_raw(spark, folder, YELLOW)
    return map_concurrently(
        spark, lambda layout: RawTable.store(database, raw_df, YELLOW, layout), layouts
    )
