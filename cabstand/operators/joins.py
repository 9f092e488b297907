"""Shared join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, isnotnull, xxhash64

# The Bloom filter has at most 2 ** 21 64-bit words; each key sets four bits in a single word.
_BLOOM_WORD_INDEX = "shiftrightunsigned(key_hash, 64 - 21)"
_BLOOM_BIT_MASK = " | ".join(
    f"(1L << int((key_hash >> {6 * n}) & 63))" for n in range(4)
)


def join_aggregate(
    df: DataFrame,
    agg_df: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to an aggregate with one row per key.

    Adaptive query execution broadcasts ``agg_df`` if it is small and otherwise splits the skewed
    partitions of ``df``. Splitting requires both sides to come directly from a shuffle, so
    ``agg_df`` is rebalanced instead of reusing the aggregation's partitioning.
    """
    condition = on if isinstance(on, str | Column) else list(on)
    return df.join(agg_df.hint("rebalance"), condition, how)


def apply_bloom_filter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys are in ``build_df``, plus false positives, without shuffling ``df``.

    Use as a prefilter before an exact join. It broadcasts a blocked Bloom filter of bounded size:
    beyond roughly ten million keys, only the false positive rate grows. The key columns must have
    the same types on both sides.
    """
    return _join_bloom_filter(df, build_df, keys, "left_semi")


def flag_bloom_matches(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag rows passing :func:`apply_bloom_filter` in ``flag_col``; equal keys get equal flags."""
    joined_df = _join_bloom_filter(df, build_df, keys, "left")
    return joined_df.withColumn(flag_col, isnotnull("filter_word")).drop(
        "filter_word", "filter_bits"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def _join_bloom_filter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = xxhash64(*keys).alias("key_hash")
    hashes_by_word = build_df.select(key_hash).groupBy(
        expr(_BLOOM_WORD_INDEX).alias("filter_word")
    )
    bloom_df = hashes_by_word.agg(bit_or(expr(_BLOOM_BIT_MASK)).alias("filter_bits"))
    might_contain = expr(
        f"filter_word = {_BLOOM_WORD_INDEX} AND ({_BLOOM_BIT_MASK}) & ~filter_bits = 0"
    )
    return (
        df.select("*", key_hash)
        .join(broadcast(bloom_df), might_contain, how)
        .drop("key_hash")
    )
