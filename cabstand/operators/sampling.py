"""Deterministic stratified sampling with an exact sample size per stratum."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from cabstand.operators.joins import join_aggregate

_BUCKET_BITS = 14


def stratified_sample(
    df: DataFrame,
    strata: Sequence[Column],
    keys: Sequence[str],
    fraction: float,
    seed: int = 0,
) -> DataFrame:
    """Uniformly sample round(fraction * n) rows, at least one, from each stratum of n rows.

    Selects the rows with the lowest hash of ``keys``, which must uniquely identify a row, so the
    result is independent of row order and partitioning. To avoid sorting whole strata, counts per
    hash bucket determine which buckets are needed, and rows are ranked only within those buckets.
    """
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must lie above 0 and at most at 1")
    key_hash = xxhash64(lit(seed), *keys)
    hashed_df = df.select(
        "*",
        struct(*strata).alias("stratum"),
        key_hash.alias("ticket"),
        shiftright(key_hash, 64 - _BUCKET_BITS).alias("bucket"),
    )
    stratum_window = Window.partitionBy("stratum")
    sample_size = greatest(
        lit(1), F.round(F.sum("count").over(stratum_window) * fraction).cast("bigint")
    )
    preceding_count = F.sum("count").over(stratum_window.orderBy("bucket")) - col(
        "count"
    )
    bucket_quotas_df = (
        hashed_df.groupBy("stratum", "bucket")
        .count()
        .select("stratum", "bucket", (sample_size - preceding_count).alias("places"))
        .filter("places > 0")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("stratum", "bucket").orderBy("ticket", *keys)
    )
    return (
        join_aggregate(hashed_df, bucket_quotas_df, ["stratum", "bucket"])
        .withColumn("place", rank_in_bucket)
        .filter("place <= places")
        .select(*df.columns)
    )
