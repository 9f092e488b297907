"""Reload redelivered source files into the lake and compact small files.

Both operations rewrite only the affected partitions via :mod:`cabstand.sinks.swap`, so an
interrupted run neither loses nor duplicates rows.
"""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, lit, xxhash64
from pyspark.sql.types import StructType

from cabstand import filesystem
from cabstand.functions.amounts import exact_sum
from cabstand.lake.clean import LAKE_PARTITIONING, clean_trips, lake_schema, read_lake
from cabstand.scratch import materialize
from cabstand.sinks.parquet import (
    cluster_for_write,
    filter_partitions,
    collect_partition_values,
)
from cabstand.sinks.swap import finish_pending_swap, replace_partitions
from cabstand.sources.literals import inline_table
from cabstand.sources.months import MonthlyFile

TARGET_FILE_BYTES = 128 * 2**20

_PARTITION_SCHEMA = "year int, month int, service_type string"


def reload_file(records: DataFrame, file: MonthlyFile, lake_path: str) -> DataFrame:
    """Replace the lake's rows from ``file`` with ``records``, which use the common column names.

    A source file can span several months and a month can contain several source files, so the
    file's old and new partitions are rewritten, preserving rows from other files. Returns one row
    per lake partition with row counts before and after, rows removed and added, and revenue.
    """
    spark = records.sparkSession
    _prepare_rewrite(spark, lake_path)
    is_from_file = col("source_file").eqNullSafe(file.stem)
    existing = read_lake(spark, lake_path, with_source_file=True)
    incoming = clean_trips(records.withColumn("source_file", lit(file.stem)), file.year)
    stale = existing.filter(is_from_file & (col("service_type") == file.service))
    affected_partitions = collect_partition_values(
        stale.filter(col("year") == file.year).union(incoming), LAKE_PARTITIONING
    )
    retained = filter_partitions(
        existing, LAKE_PARTITIONING, affected_partitions
    ).filter(~is_from_file)
    rows = cluster_for_write(
        retained.unionByName(incoming), LAKE_PARTITIONING, sort_by=["source_file"]
    )
    previous = replace_partitions(
        rows, lake_path, LAKE_PARTITIONING, emptied=affected_partitions
    )

    removed_counts = previous.filter(is_from_file).groupBy(*LAKE_PARTITIONING).count()
    stats_after = (
        read_lake(spark, lake_path, with_source_file=True)
        .groupBy(*LAKE_PARTITIONING)
        .agg(
            count_if(is_from_file).alias("rows_added"),
            count("*").alias("rows_after"),
            exact_sum("total_amount").alias("revenue_after"),
        )
    )
    return stats_after.join(removed_counts, list(LAKE_PARTITIONING), "left").selectExpr(
        *LAKE_PARTITIONING,
        "rows_after - rows_added + coalesce(count, 0) AS rows_before",
        "coalesce(count, 0) AS rows_removed",
        "rows_added",
        "rows_after",
        "revenue_after",
    )


def compact(
    spark: SparkSession, lake_path: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact partitions that have more files than needed for the target file size.

    Each output file is written by a separate task, so large partitions are compacted in parallel.
    Returns one row per partition with its row count, revenue, and file counts before and after.
    """
    if target_bytes < 1:
        raise ValueError("the target file size must be positive")
    _prepare_rewrite(spark, lake_path)
    stats_before = materialize(_get_partition_file_stats(spark, lake_path))
    target_file_counts = {
        tuple(partition): math.ceil(size_bytes / target_bytes)
        for *partition, n_files, size_bytes in stats_before.collect()
        if math.ceil(size_bytes / target_bytes) < n_files
    }
    if target_file_counts:
        replace_partitions(
            _repartition_for_compaction(spark, lake_path, target_file_counts),
            lake_path,
            LAKE_PARTITIONING,
        )

    partition_cols = list(LAKE_PARTITIONING)
    return (
        read_lake(spark, lake_path)
        .groupBy(partition_cols)
        .agg(count("*").alias("row_count"), exact_sum("total_amount").alias("revenue"))
        .join(
            stats_before.selectExpr(*partition_cols, "files AS files_before"),
            partition_cols,
        )
        .join(
            _get_partition_file_stats(spark, lake_path).selectExpr(
                *partition_cols, "files AS files_after"
            ),
            partition_cols,
        )
    )


def _repartition_for_compaction(
    spark: SparkSession, lake_path: str, target_file_counts: dict[tuple, int]
) -> DataFrame:
    """Read the given lake partitions into one Spark partition per output file.

    Rows are distributed by a hash of their file name and row index, which avoids skew from
    duplicate rows and is deterministic across task retries.
    """
    task_offsets = accumulate(target_file_counts.values(), initial=0)
    plan = inline_table(
        spark,
        [
            (*key, n_files, offset)
            for (key, n_files), offset in zip(target_file_counts.items(), task_offsets)
        ],
        f"{_PARTITION_SCHEMA}, files int, first_task int",
    )
    position_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
    rows = (
        spark.read.schema(lake_schema())
        .parquet(lake_path)
        .withColumn("position", position_hash)
    )
    return (
        filter_partitions(rows, LAKE_PARTITIONING, target_file_counts)
        .join(broadcast(plan), list(LAKE_PARTITIONING))
        .withColumn("task", expr("int(first_task + pmod(position, files))"))
        .repartitionById(sum(target_file_counts.values()), "task")
        .select(*lake_schema().names)
        .sortWithinPartitions(*LAKE_PARTITIONING, "source_file")
    )


def _get_partition_file_stats(spark: SparkSession, lake_path: str) -> DataFrame:
    """Return ``files`` and ``bytes`` per partition without reading file contents."""
    listing = spark.read.format("binaryFile").load(lake_path)
    files = listing.to(StructType.fromDDL(f"{_PARTITION_SCHEMA}, length bigint"))
    return files.groupBy(*LAKE_PARTITIONING).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def _prepare_rewrite(spark: SparkSession, lake_path: str) -> None:
    if filesystem.exists(spark, f"{lake_path}/_spark_metadata"):
        raise ValueError(
            f"{lake_path} has the log of Spark's file sink, which must keep its files"
        )
    finish_pending_swap(spark, lake_path, LAKE_PARTITIONING)
