"""Incremental updates of the fact table and the monthly mart.

The pickup time is part of the trip key, so all records of a trip fall in one pickup month. New files
therefore affect only the month partitions in which they have valid records, however late they arrive.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, count_if, expr, when
from pyspark.sql.types import StructType

from cabstand.functions.amounts import exact_sum
from cabstand.functions.times import year_and_month
from cabstand.operators.joins import apply_bloom_filter
from cabstand.plans.fact import (
    FACT_PARTITIONING,
    DEDUP_ORDER,
    TRIP_KEY,
    as_stored_fact,
    distinct_trips_prefiltered,
    with_pickup_month,
)
from cabstand.plans.marts import (
    MONTH_KEY,
    MONTH_MART_CLUSTERING,
    MONTH_MART_INPUTS,
    MONTH_MART_SCHEMA,
    build_monthly_revenue,
)
from cabstand.plans.staging import lightly_typed_sql
from cabstand.sinks.parquet import (
    cluster_for_write,
    filter_partitions,
    collect_partition_values,
)
from cabstand.sinks.swap import open_for_update, read_current, replace_partitions

MART_PARTITIONING = ("year", "month")


@dataclass(frozen=True)
class TableUpdate:
    """Result of an update: the rewritten ``months``, their ``previous`` rows, and the updated ``table``."""

    months: Sequence[date]
    previous: DataFrame
    table: DataFrame


@dataclass(frozen=True)
class TripTableUpdate(TableUpdate):
    """Result of a trip table update, with the key and pickup month of each ``incoming`` record."""

    incoming: DataFrame


def merge_into_fact(valid_df: DataFrame, folder: str) -> TripTableUpdate:
    """Upsert valid records into the fact table under ``folder``, creating it if needed.

    Existing and new records are deduplicated by the same rule as in a full build. The merge is
    idempotent, and the result matches a full build regardless of arrival order.
    """
    return _merge_trips(valid_df, f"{folder}/fact_trips", DEDUP_ORDER, as_stored_fact)


def merge_into_slim_fact(valid_df: DataFrame, folder: str) -> TripTableUpdate:
    """Upsert like :func:`merge_into_fact`, into a narrow table with only the monthly mart's inputs."""

    def build_slim_fact(trips: DataFrame) -> DataFrame:
        return cluster_for_write(with_pickup_month(trips), FACT_PARTITIONING)

    return _merge_trips(
        valid_df, f"{folder}/counted_trips", MONTH_MART_INPUTS, build_slim_fact
    )


def refresh_month_mart(trips: TableUpdate, folder: str) -> TableUpdate:
    """Recompute the revenue mart under ``folder`` for the months affected by a trip merge."""
    mart_path = f"{folder}/mart_month_revenue"
    revenue_df = build_monthly_revenue(_get_rewritten_rows(trips))
    clustered_df = cluster_for_write(
        revenue_df, MART_PARTITIONING, sort_by=MONTH_MART_CLUSTERING
    )
    previous_df = replace_partitions(clustered_df, mart_path, MART_PARTITIONING)
    return TableUpdate(
        trips.months, previous_df, read_month_mart(revenue_df.sparkSession, folder)
    )


def read_month_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Read the revenue mart written by :func:`refresh_month_mart` under ``folder``."""
    schema = StructType.fromDDL(MONTH_MART_SCHEMA)
    return read_current(
        spark, f"{folder}/mart_month_revenue", schema, MART_PARTITIONING
    )


def summarize_fact_changes(update: TripTableUpdate) -> DataFrame:
    """Summarize an update per pickup month: trips before and after, inserted and repriced, and revenue.

    A merge never deletes trips, so the increase in row count is the number of inserts. A total can
    change only when a record arrives for an existing month, so only those trips are compared.
    """
    before_df = update.previous.groupBy("pickup_month").agg(
        count("*").alias("replaced")
    )
    late_keys_df = update.incoming.join(
        broadcast(before_df), "pickup_month", "left_semi"
    )
    old_df, new_df = (
        apply_bloom_filter(df, late_keys_df, TRIP_KEY)
        for df in (update.previous, _get_rewritten_rows(update))
    )
    repriced_df = (
        new_df.join(
            old_df.selectExpr("trip_id", "total_amount AS old_total"), "trip_id"
        )
        .groupBy("pickup_month")
        .agg(count_if(col("old_total") != col("total_amount")).alias("repriced"))
    )
    after_df = update.table.groupBy("pickup_month").agg(
        count("*").alias("trips_after"),
        exact_sum("total_amount").alias("revenue_after"),
    )
    is_rewritten = col("pickup_month").isin(list(update.months))
    return (
        after_df.join(before_df, "pickup_month", "left")
        .join(repriced_df, "pickup_month", "left")
        .fillna(0, ["replaced", "repriced"])
        .withColumn(
            "inserted", when(is_rewritten, expr("trips_after - replaced")).otherwise(0)
        )
        .select(
            *year_and_month("pickup_month"),
            (col("trips_after") - col("inserted")).alias("trips_before"),
            "inserted",
            "repriced",
            "trips_after",
            "revenue_after",
        )
    )


def get_mart_changes(update: TableUpdate) -> DataFrame:
    """Return the mart rows that a refresh inserted or deleted, or whose trip count or revenue changed."""

    def select_metrics(df: DataFrame, prefix: str) -> DataFrame:
        metric_exprs = (
            f"total_trips AS {prefix}_trips",
            f"total_revenue AS {prefix}_revenue",
        )
        return df.selectExpr(*MONTH_KEY, *metric_exprs)

    months = [(month.year, month.month) for month in update.months]
    refreshed_df = filter_partitions(update.table, MART_PARTITIONING, months)
    return (
        select_metrics(update.previous, "old")
        .join(select_metrics(refreshed_df, "new"), list(MONTH_KEY), "full")
        .filter("NOT (old_trips <=> new_trips AND old_revenue <=> new_revenue)")
        .selectExpr(
            *MONTH_KEY,
            "CASE WHEN old_trips IS NULL THEN 'insert' WHEN new_trips IS NULL THEN 'delete'"
            " ELSE 'update' END AS change_type",
            "old_trips",
            "old_revenue",
            "new_trips",
            "new_revenue",
        )
    )


def _merge_trips(
    valid_df: DataFrame,
    table: str,
    columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> TripTableUpdate:
    """Deduplicate existing and new rows, apply ``transform``, and overwrite the affected months."""
    spark = valid_df.sparkSession
    select_exprs = (*TRIP_KEY, *map(lightly_typed_sql, columns))
    incoming_df = valid_df.withColumnRenamed(
        "payment_type", "payment_type_id"
    ).selectExpr(*select_exprs)
    schema = transform(distinct_trips_prefiltered(incoming_df, *columns)).schema
    keys_df = with_pickup_month(incoming_df.select(*TRIP_KEY))
    months = collect_partition_values(keys_df, FACT_PARTITIONING)
    target_df = open_for_update(spark, table, schema, FACT_PARTITIONING)
    existing_df = filter_partitions(target_df, FACT_PARTITIONING, months).selectExpr(
        *select_exprs
    )
    deduped_df = distinct_trips_prefiltered(
        incoming_df.unionByName(existing_df), *columns
    )
    previous_df = replace_partitions(transform(deduped_df), table, FACT_PARTITIONING)
    merged_df = read_current(spark, table, schema, FACT_PARTITIONING)
    return TripTableUpdate(
        [month for (month,) in months], previous_df, merged_df, keys_df
    )


def _get_rewritten_rows(trips: TableUpdate) -> DataFrame:
    return trips.table.filter(col("pickup_month").isin(list(trips.months)))
