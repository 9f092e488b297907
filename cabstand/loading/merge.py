"""Insert-only merges of monthly CSV files into one catalog table per service.

A row is inserted only if its fingerprint is not in the target, so loads are idempotent. Rows are
never updated, and duplicates within a new file are preserved. Fields map to columns by position.
Multiple requests are batched into one job, with the same result as merging them sequentially.

Tables are partitioned by pickup day or month. A merge reads fingerprints only from the affected
partitions and shuffles little more than the incoming row count, so its cost does not grow with the
table's history.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, concat, lit
from pyspark.sql.types import StructType

from cabstand import filesystem
from cabstand.functions.file_names import file_stem
from cabstand.functions.keys import (
    identity_columns,
    priced_fingerprint,
    trip_fingerprint,
)
from cabstand.functions.times import day_of, month_start
from cabstand.loading.intake import take_in
from cabstand.loading.outcomes import Outcome, load_by_service
from cabstand.loading.targets import prune_target_partitions
from cabstand.operators.insert_only import rows_to_insert
from cabstand.operators.joins import union_all
from cabstand.plans.fact import TRIP_KEY
from cabstand.services import SERVICES, Service
from cabstand.sinks.catalog import Database
from cabstand.sinks.csv_files import land_csv_files
from cabstand.sinks.parquet import cluster_for_write
from cabstand.sources.csv_binding import parse_by_position
from cabstand.sources.csv_files import CsvFiles, read_lines
from cabstand.sources.literals import inline_table
from cabstand.sources.months import MonthlyFile
from cabstand.sources.trips import to_canonical_schema

MergeFunction = Callable[[Database, str, Sequence[MonthlyFile]], list[Outcome]]


@dataclass(frozen=True)
class _MergeConfig:
    fingerprint: Callable[[Sequence[str]], Column]
    ignore_surplus: bool
    partition: str
    partition_of: Callable[[str], Column]


_STAGED_CONFIG = _MergeConfig(priced_fingerprint, False, "pickup_month", month_start)
_PARTITIONED_CONFIG = _MergeConfig(trip_fingerprint, True, "pickup_date", day_of)


def staged_merge(
    database: Database, source: str, files: Sequence[MonthlyFile]
) -> list[Outcome]:
    """Merge files through a persistent staging table.

    The fingerprint includes fare and distance, so a corrected fare is inserted as a new row. A line
    with extra fields fails the whole file.
    """

    def merge_service(
        service: Service, service_files: list[MonthlyFile]
    ) -> dict[MonthlyFile, Outcome]:
        staging_table = f"{_target_table_name(service)}_staging"
        database.create_if_absent(staging_table, _staging_schema(service))
        database.truncate(staging_table)
        try:
            return _merge(
                database, source, service, service_files, staging_table, _STAGED_CONFIG
            )
        finally:
            database.truncate(staging_table)

    return load_by_service(database.spark, files, merge_service)


def partitioned_merge(
    database: Database,
    source_files: CsvFiles,
    lake_path: str,
    files: Sequence[MonthlyFile],
) -> list[Outcome]:
    """Land files in the lake as uncompressed CSV, then load them with :func:`merge_into_days`."""
    land_csv_files(source_files.only(files), lake_path, gzip=False)
    return merge_into_days(database, lake_path, files)


def merge_into_days(
    database: Database, source: str, files: Sequence[MonthlyFile]
) -> list[Outcome]:
    """Merge files into tables partitioned by pickup day.

    The fingerprint excludes amounts, so a corrected fare is ignored. Extra fields are also ignored.
    """

    def merge_service(
        service: Service, service_files: list[MonthlyFile]
    ) -> dict[MonthlyFile, Outcome]:
        with database.temporary_table(_staging_schema(service)) as staging_table:
            return _merge(
                database,
                source,
                service,
                service_files,
                staging_table,
                _PARTITIONED_CONFIG,
            )

    return load_by_service(database.spark, files, merge_service)


def read_merged(database: Database, service: Service) -> DataFrame:
    """Read a service's target table, or return an empty DataFrame if it does not exist yet."""
    if not database.has(_target_table_name(service)):
        return inline_table(database.spark, [], _target_schema(service))
    return database.read(_target_table_name(service))


def read_merged_trips(database: Database) -> DataFrame:
    """Union both services' target tables and select the lineage, key and main measure columns."""
    metadata_cols = ("unique_row_id", "filename")
    trips_df = union_all(
        to_canonical_schema(read_merged(database, s), s, *metadata_cols)
        for s in SERVICES
    )
    measure_cols = ("passenger_count", "trip_distance", "fare_amount", "total_amount")
    return trips_df.select("service_type", *metadata_cols, *TRIP_KEY, *measure_cols)


def _merge(
    database: Database,
    source: str,
    service: Service,
    files: Sequence[MonthlyFile],
    staging_table: str,
    config: _MergeConfig,
) -> dict[MonthlyFile, Outcome]:
    spark = database.spark

    def stage_files(paths: list[str]) -> None:
        parsed_df = parse_by_position(
            read_lines(spark, paths, service), service, config.ignore_surplus
        )
        metadata_cols = {
            "unique_row_id": config.fingerprint(identity_columns(service)),
            "filename": concat(file_stem("file_name"), lit(".csv")),
        }
        database.append(staging_table, parsed_df.withColumns(metadata_cols))

    def read_validation_results() -> DataFrame:
        return database.read(staging_table).select("filename", "reason")

    outcomes = take_in(spark, source, files, stage_files, read_validation_results)
    valid_files = [
        f"{file.stem}.csv"
        for file in dict.fromkeys(files)
        if outcomes[file].status == "ok"
    ]
    target_table = _target_table_name(service)
    schema = _target_schema(service)
    schema.add(
        config.partition, "date", metadata={"comment": "Day or month of the pickup"}
    )
    database.create_if_absent(target_table, schema, [config.partition])
    if valid_files:
        load_order_df = inline_table(
            spark, enumerate(valid_files), "arrival int, filename string"
        )
        incoming_df = database.read(staging_table).join(
            broadcast(load_order_df), "filename"
        )
        _insert_new(database, service, incoming_df, config)
    return outcomes


def _insert_new(
    database: Database, service: Service, staged_df: DataFrame, config: _MergeConfig
) -> None:
    target_table = _target_table_name(service)
    partition_col = config.partition
    partition_fn = config.partition_of
    incoming_df = staged_df.withColumn(
        partition_col, partition_fn(service.column("pickup_datetime"))
    )
    target_df = database.read(target_table)
    if filesystem.find(
        database.spark, database.path(target_table), f"{partition_col}=*"
    ):
        target_df = prune_target_partitions(
            target_df, incoming_df, service, partition_col, partition_fn
        )
    with rows_to_insert(
        incoming_df, target_df, "unique_row_id", "arrival"
    ) as new_rows_df:
        database.append(target_table, cluster_for_write(new_rows_df, [partition_col]))


def _target_table_name(service: Service) -> str:
    return f"{service.name}_tripdata"


def _target_schema(service: Service) -> StructType:
    metadata_schema = (
        StructType()
        .add("unique_row_id", "string", metadata={"comment": "Fingerprint of the trip"})
        .add(
            "filename",
            "string",
            metadata={"comment": "Monthly file that the row came from"},
        )
    )
    return StructType([*metadata_schema, *service.schema])


def _staging_schema(service: Service) -> StructType:
    return _target_schema(service).add("reason", "string")
