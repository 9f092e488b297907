"""Insert-only tables of typed records, with idempotent loads that are safe to retry.

Each table is owned by a single queue or stream, which assigns its load IDs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.types import StructType

from cabstand.functions.keys import identity_columns, trip_fingerprint
from cabstand.functions.times import month_start
from cabstand.operators.insert_only import rows_to_insert
from cabstand.services import TIMES, Service
from cabstand.sinks.parquet import cluster_for_write, read_loads, write_load

_PARTITIONING = ("pickup_month",)


def insert_new_trips(
    raw_df: DataFrame, service: Service, target_dir: str, load_id: int
) -> None:
    """Write records whose trip fingerprint is not in any earlier load, under ``load_id``.

    ``raw_df`` has the service's Parquet columns and a numeric ``arrival`` column that orders its
    files. Records are checked only against lower load IDs, so rerunning a load is idempotent.
    """
    incoming_df = raw_df.withColumns(
        {
            "unique_row_id": trip_fingerprint(identity_columns(service)),
            "pickup_month": month_start(service.column("pickup_datetime")),
        }
    )
    target_df = read_target(raw_df.sparkSession, target_dir, service).filter(
        col("load_id") < load_id
    )
    if load_id > 0:
        target_df = prune_target_partitions(
            target_df, incoming_df, service, "pickup_month", month_start
        )
    with rows_to_insert(
        incoming_df, target_df, "unique_row_id", "arrival"
    ) as inserts_df:
        clustered_df = cluster_for_write(
            inserts_df.select(*_target_schema(service).names), _PARTITIONING
        )
        write_load(
            clustered_df, _table_path(target_dir, service), load_id, _PARTITIONING
        )


def read_target(spark: SparkSession, target_dir: str, service: Service) -> DataFrame:
    """Read a service's target table, with ``unique_row_id``, ``pickup_month`` and ``load_id``."""
    return read_loads(spark, _table_path(target_dir, service), _target_schema(service))


def prune_target_partitions(
    target_df: DataFrame,
    incoming_df: DataFrame,
    service: Service,
    partition_col: str,
    partition_fn: Callable[[str], Column],
) -> DataFrame:
    """Prune a table partitioned by pickup time to partitions that may hold incoming fingerprints.

    This avoids scanning the full history on each load. A record with only one timestamp has the
    same fingerprint whether that is the pickup or the dropoff, so a null pickup falls back to the
    dropoff and the null partition is always included.
    """
    event_time_sql = f"coalesce({', '.join(map(service.column, TIMES))})"
    affected_partitions = (
        incoming_df.select(partition_fn(event_time_sql)).dropna().distinct().collect()
    )
    return target_df.filter(
        col(partition_col).isin([row[0] for row in affected_partitions])
        | isnull(partition_col)
    )


def _table_path(target_dir: str, service: Service) -> str:
    return f"{target_dir}/{service.name}_tripdata"


def _target_schema(service: Service) -> StructType:
    fields = [*StructType().add("unique_row_id", "string"), *service.parquet_schema]
    return StructType(fields).add("pickup_month", "date")
