"""Upsert trips so that later corrections replace existing records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from cabstand.plans.fact import TRIP_KEY_BY_CARDINALITY, with_pickup_month
from cabstand.sinks.parquet import cluster_for_write, filter_affected_partitions
from cabstand.sinks.swap import open_for_update, read_current, replace_partitions

_PARTITIONING = ("pickup_month",)

# Keep the first record per trip when sorted by these columns descending, nulls last.
_PRECEDENCE = ("source_file", "total_amount", "fare_amount", "trip_distance")


def upsert_trips(df: DataFrame, table_path: str) -> DataFrame:
    """Upsert one service's records (canonical schema) into its table and return the table.

    The table has one row per trip: the record from the latest file, with ``first_file`` set to the
    earliest file containing the trip. Both are min/max aggregates, so the upsert is idempotent and
    independent of file order. Only the affected pickup month partitions are read and rewritten.
    """
    spark, df = df.sparkSession, df.drop("has_passengers")
    incoming_df = with_pickup_month(df.withColumn("first_file", col("source_file")))
    target_df = open_for_update(spark, table_path, incoming_df.schema, _PARTITIONING)
    affected_df = filter_affected_partitions(target_df, _PARTITIONING, incoming_df)

    tiebreaker_cols = [
        name
        for name in df.columns
        if name not in (*TRIP_KEY_BY_CARDINALITY, *_PRECEDENCE)
    ]
    merged_df = (
        affected_df.unionByName(incoming_df)
        .groupBy(*TRIP_KEY_BY_CARDINALITY, *_PARTITIONING)
        .agg(
            F.max(struct(*_PRECEDENCE, *tiebreaker_cols)).alias("latest"),
            F.min("first_file").alias("first_file"),
        )
        .select("*", "latest.*")
        .select(*incoming_df.columns)
    )
    replace_partitions(
        cluster_for_write(merged_df, _PARTITIONING), table_path, _PARTITIONING
    )
    return read_current(spark, table_path, incoming_df.schema, _PARTITIONING)
