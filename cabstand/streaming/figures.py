"""Streaming aggregations of trips into report tables. No watermark is set, so late rows are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cabstand.functions.amounts import EXACT_DECIMAL_TYPE, decimal_sum
from cabstand.functions.times import hour_start, month_start
from cabstand.plans.staging import DEFAULT_YEARS, Years, valid_records
from cabstand.scratch import working_copy
from cabstand.sinks.parquet import cluster_for_write, filter_affected_partitions
from cabstand.sinks.swap import open_for_update, read_current, replace_partitions
from cabstand.streaming.arrivals import FileStream
from cabstand.warehouse import incremental

_ZONE_HOUR_KEY = ["pickup_location_id", "hour_start"]
_PICKUPS_PARTITIONING = ("pickup_month",)
_PICKUPS_SCHEMA = (
    "pickup_location_id bigint, hour_start timestamp_ntz,"
    f" pickups bigint, passengers bigint, revenue {EXACT_DECIMAL_TYPE}, last_batch bigint, pickup_month date"
)


def month_revenue_stream(
    records: FileStream, folder: str, years: Years = DEFAULT_YEARS
) -> DataStreamWriter:
    """Incrementally refresh the monthly revenue mart under ``folder``.

    A later record can supersede one already aggregated, even from the other service, and a streaming
    sum does not support retractions. Each batch is therefore upserted into a slim fact table, and the
    affected months are re-aggregated. Both steps are idempotent when a batch is replayed.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        fact_update = incremental.merge_into_slim_fact(
            valid_records(batch_df, years), folder
        )
        incremental.refresh_month_mart(fact_update, folder)

    return records.each_batch(process_batch, folder)


def hourly_pickups_stream(
    records: FileStream, folder: str, years: Years = DEFAULT_YEARS
) -> DataStreamWriter:
    """Maintain a table of pickups, passengers and revenue per pickup zone and hour.

    The table is the only state: one row per zone and hour, regardless of trip volume. A batch's
    totals are added to the affected month partitions in a single swap. Each row stores the ID of the
    last batch that updated it, so a replayed batch is not double-counted.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        schema = StructType.fromDDL(_PICKUPS_SCHEMA)
        target_df = open_for_update(
            batch_df.sparkSession, folder, schema, _PICKUPS_PARTITIONING
        )
        with working_copy(
            _hourly_totals(valid_records(batch_df, years), batch_id)
        ) as totals_df:
            affected_df = filter_affected_partitions(
                target_df, _PICKUPS_PARTITIONING, totals_df
            )
            if affected_df.filter(col("last_batch") >= batch_id).isEmpty():
                merged_df = cluster_for_write(
                    _merge_totals(affected_df.unionByName(totals_df)),
                    _PICKUPS_PARTITIONING,
                )
                replace_partitions(merged_df, folder, _PICKUPS_PARTITIONING)

    return records.each_batch(process_batch, folder)


def read_hourly_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table written by :func:`hourly_pickups_stream`."""
    pickups_df = read_current(
        spark, folder, StructType.fromDDL(_PICKUPS_SCHEMA), _PICKUPS_PARTITIONING
    )
    return pickups_df.select(
        *_ZONE_HOUR_KEY, "pickups", "passengers", col("revenue").cast("double")
    )


def _hourly_totals(valid_df: DataFrame, batch_id: int) -> DataFrame:
    totals_df = valid_df.groupBy(
        "pickup_location_id", hour_start().alias("hour_start")
    ).agg(
        count("*").alias("pickups"),
        F.sum("passenger_count").alias("passengers"),
        decimal_sum("total_amount").alias("revenue"),
        lit(batch_id).cast("bigint").alias("last_batch"),
    )
    return totals_df.withColumn("pickup_month", month_start("hour_start"))


def _merge_totals(totals_df: DataFrame) -> DataFrame:
    return totals_df.groupBy(*_ZONE_HOUR_KEY, *_PICKUPS_PARTITIONING).agg(
        *(F.sum(name).alias(name) for name in ("pickups", "passengers", "revenue")),
        F.max("last_batch").alias("last_batch"),
    )
