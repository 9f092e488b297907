"""Exact running totals, without sorting a group's rows in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct, zeroifnull

from cabstand.scratch import materialize


def with_exclusive_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    value_col: str,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add ``total_before``: the sum of ``value_col`` over the preceding rows in the same group.

    Rows are split into range partitions of similar size and materialized to fix the boundaries.
    Each range is summed independently, then offset by the totals of the preceding ranges. A group
    has at most one such total per partition. ``order_by`` should have no ties.
    """
    range_key = struct(spark_partition_id().alias("range_number"), *group_cols)
    partitioned_df = materialize_fn(
        df.repartitionByRange(*group_cols, *order_by).withColumn("part", range_key)
    )
    range_totals_df = partitioned_df.groupBy("part").agg(
        F.sum(value_col).alias("part_total")
    )
    offset_window = Window.partitionBy(
        col("part").withField("range_number", lit(0))
    ).orderBy("part")
    offsets_df = range_totals_df.select(
        "part", _exclusive_running_sum("part_total", offset_window).alias("part_start")
    )
    local_sum = _exclusive_running_sum(
        value_col, Window.partitionBy("part").orderBy(*order_by)
    )
    running_total = (col("part_start") + local_sum).alias("total_before")
    return partitioned_df.join(offsets_df, "part").select(*df.columns, running_total)


def _exclusive_running_sum(value_col: str, window: Window) -> Column:
    return zeroifnull(
        F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
