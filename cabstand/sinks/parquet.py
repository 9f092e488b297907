"""Helpers for reading and writing path-based Parquet tables."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id, struct
from pyspark.sql.types import LongType, StructField, StructType

from cabstand import filesystem
from cabstand.scratch import create_scratch_folder
from cabstand.session import tune_for_partitioned_tables
from cabstand.sources.literals import inline_table

# AQE coalesces and splits whole shuffle partitions, so a higher count means fewer table partitions
# share one. Above the bypass-merge threshold, though, tasks buffer and sort their shuffle output.
_NUM_BUCKETS = 200


def cluster_for_write(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Repartition and sort ``df`` to avoid small files and split large partitions across tasks.

    Rows with equal ``cluster_by`` values are co-located within each partition, so readers can skip
    most files using footer statistics. ``sort_by`` only sorts rows within each file, which avoids
    the sampling pass required for range partitioning.
    """
    spark = df.sparkSession
    sort_cols = [*partition_by, *cluster_by, *sort_by]
    if partition_by:
        tune_for_partitioned_tables(spark)
    if partition_by and cluster_by:
        # Salt with the input partition ID to split a skewed key, even if its rows are identical.
        salted_df = df.withColumn("source_task", spark_partition_id())
        repartitioned_df = salted_df.repartitionByRange(
            *partition_by, *cluster_by, "source_task"
        )
        df = repartitioned_df.drop("source_task")
    elif partition_by:
        df = df.hint("rebalance", _NUM_BUCKETS, *partition_by)
    elif cluster_by:
        df = df.hint("rebalance", *cluster_by)
    return df.sortWithinPartitions(*sort_cols) if sort_cols else df


def write_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``folder`` must not already exist."""
    df.write.parquet(folder, partitionBy=list(partition_by))
    return read_table(df.sparkSession, folder, df.schema)


def write_scratch_table(
    df: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Call :func:`write_table` with a new folder that is deleted when the application exits."""
    return write_table(
        df, f"{create_scratch_folder(df.sparkSession, 'table')}/{name}", partition_by
    )


def read_table(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a table with its partition columns, or return an empty DataFrame if it doesn't exist."""
    if not filesystem.exists(spark, folder):
        return inline_table(spark, [], schema)
    return spark.read.schema(schema).parquet(folder).select(*schema.names)


def collect_partition_values(df: DataFrame, partition_by: Sequence[str]) -> list[tuple]:
    """Collect the distinct partition values to the driver: one tuple per partition, not per row."""
    return [tuple(row) for row in df.select(*partition_by).distinct().collect()]


def filter_partitions(
    df: DataFrame, partition_by: Sequence[str], partitions: Iterable[Sequence]
) -> DataFrame:
    """Filter to the given partitions (null-safe); all others are pruned from the scan."""
    key_type = df.select(*partition_by).schema.toNullable()
    keys = [struct(*map(lit, values)).cast(key_type) for values in partitions]
    return df.filter(struct(*partition_by).isin(keys) if keys else lit(False))


def filter_affected_partitions(
    df: DataFrame, partition_by: Sequence[str], changes_df: DataFrame
) -> DataFrame:
    """Filter ``df`` to the partitions in ``changes_df``, which isn't scanned if ``df`` is empty."""
    if df.isEmpty():
        return df
    return filter_partitions(
        df, partition_by, collect_partition_values(changes_df, partition_by)
    )


def write_load(
    df: DataFrame, folder: str, load_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` to a table's ``load_id`` partition. Reusing an ID overwrites only that load.

    This makes appends idempotent: a retry overwrites partial output from an interrupted attempt.
    """
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(f"{folder}/load_id={load_id}", "overwrite", list(partition_by))


def read_loads(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a table written by :func:`write_load`, including the ``load_id`` column."""
    return read_table(
        spark, folder, StructType([*schema, StructField("load_id", LongType())])
    )
