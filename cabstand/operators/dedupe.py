"""Deduplicate rows by key."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from cabstand.operators.joins import flag_bloom_matches


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    non_null_cols: Collection[str] = (),
) -> DataFrame:
    """Keep the first row per key by ascending ``order_by``, nulls last; null keys compare equal.

    Only the key and ordering columns are returned, so no tiebreaker is needed. Using an aggregate
    instead of a window lets each task shuffle one row per key, however many duplicates it reads.
    Spark uses a sort aggregate, which is fastest with the highest-cardinality key first. An is-null
    flag sorts nulls last and is omitted for the columns in ``non_null_cols``.
    """
    sort_fields_sql = ", ".join(
        name if name in non_null_cols else f"isnull({name}) AS {name}_is_null, {name}"
        for name in order_by
    )
    deduplicated_df = df.groupBy(*keys).agg(
        expr(f"min(struct({sort_fields_sql}))").alias("least")
    )
    return deduplicated_df.select(*keys, *(f"least.{name}" for name in order_by))


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with a unique key and duplicate candidates; null keys compare equal.

    Only key hashes are shuffled. The candidates include every row with a duplicate key, plus a
    few false positives, so only they need to be deduplicated.
    """
    hashed_df = df.withColumn("hashed_key", xxhash64(*keys))
    duplicate_hashes_df = hashed_df.groupBy("hashed_key").count().filter("count > 1")
    flagged_df = flag_bloom_matches(
        hashed_df, duplicate_hashes_df, ["hashed_key"], "may_repeat"
    )
    unique_df = flagged_df.filter("NOT may_repeat")
    candidates_df = flagged_df.filter("may_repeat")
    return unique_df.select(*df.columns), candidates_df.select(*df.columns)
