"""Load jobs that read a dataset directory and write their tables to scratch storage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions.amounts import exact_sum
from cabstand.functions.times import day_of
from cabstand.loading import inference, merge, publish, queue
from cabstand.loading.quarantine import load_with_quarantine
from cabstand.loading.upsert import upsert_trips
from cabstand.operators.joins import union_all
from cabstand.plans.fact import TRIP_KEY
from cabstand.plans.staging import Years
from cabstand.scratch import create_scratch_folder, unique_name, working_folder
from cabstand.services import FIELDS, SERVICE_NAMES, SERVICES, Service, service_named
from cabstand.session import map_concurrently
from cabstand.sinks.catalog import Database
from cabstand.sinks.parquet import write_scratch_table
from cabstand.sources.dataset import read_csv_deliveries, read_load_queue
from cabstand.sources.literals import inline_table
from cabstand.sources.months import monthly_files
from cabstand.sources.trips import (
    read_raw,
    split_by_file_month,
    unite,
    to_canonical_schema,
)

_BACKFILL_YEARS = Years(2019, 2021)


def merge_load_restart(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Process half of the load queue, resume from the persisted ledger, and return the ledger."""
    raw_dfs = {service: read_raw(spark, dataset_dir, service) for service in SERVICES}
    runs = read_load_queue(spark, dataset_dir)
    target_dir = create_scratch_folder(spark, "load_queue")
    queue.work_queue(spark, raw_dfs, runs, target_dir, max_runs=len(runs) // 2)
    queue.work_queue(spark, raw_dfs, runs, target_dir)
    return queue.read_ledger(spark, target_dir)


def upsert_corrected_trips(
    spark: SparkSession, dataset_dir: str, cutoff_month: str = "2019-12"
) -> DataFrame:
    """Load files up to ``cutoff_month``, upsert later files, and return both services' trips."""
    target_dir = create_scratch_folder(spark, "upsert")

    def load_service(service: Service) -> DataFrame:
        records_df = to_canonical_schema(read_raw(spark, dataset_dir, service), service)
        initial_df, updates_df = split_by_file_month(records_df, cutoff_month)
        upsert_trips(initial_df, f"{target_dir}/{service.name}_tripdata")
        return upsert_trips(updates_df, f"{target_dir}/{service.name}_tripdata")

    measure_cols = ("trip_distance", "fare_amount", "total_amount")
    trips_df = union_all(map_concurrently(spark, load_service, SERVICES))
    return trips_df.select(
        "service_type", *TRIP_KEY, "source_file", "first_file", *measure_cols
    )


def csv_quarantine(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Load the valid lines of all CSV files and return the quarantined lines."""
    csv_files = read_csv_deliveries(spark, dataset_dir).spread()
    _, quarantine_df = load_with_quarantine(
        csv_files, create_scratch_folder(spark, "csv_load")
    )
    return quarantine_df


def csv_table_definitions(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Generate a ``CREATE TABLE`` statement from each CSV file's inferred schema."""
    inferred_df = inference.infer_columns(
        read_csv_deliveries(spark, dataset_dir).spread()
    )
    return inference.generate_table_ddl(inferred_df)
