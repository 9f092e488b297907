"""Compute the rows that a sequence of insert-only merges would add to a table."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit

from cabstand.operators.joins import apply_bloom_filter
from cabstand.scratch import working_copy


@contextmanager
def rows_to_insert(
    incoming: DataFrame, stored: DataFrame, key: str, arrival: str
) -> Iterator[DataFrame]:
    """Yield the incoming rows whose key is in neither ``stored`` nor an earlier batch.

    The result is valid only inside the context. ``arrival`` is the batch sequence column. As with
    sequential merges, each new key keeps all its rows from the first batch that contains it.
    All batches are evaluated together, so stored keys are read once rather than once per batch,
    and only those that may match an incoming key are shuffled. The anti join uses only conflicting
    keys, which are materialized first so that Spark knows their size. If there are few, as is the
    case unless a batch is reloaded, Spark broadcasts them and avoids shuffling the incoming rows.
    """
    if not stored.isEmpty():
        stored = apply_bloom_filter(stored.select(key), incoming, [key])
    all_keys_df = incoming.select(
        key, arrival, lit(False).alias("is_stored")
    ).unionByName(
        stored.select(key, lit(True).alias("is_stored")), allowMissingColumns=True
    )
    conflicts_df = (
        all_keys_df.groupBy(col(key).alias("contested_key"))
        .agg(
            F.min(arrival).alias("first_arrival"),
            F.max(arrival).alias("last_arrival"),
            bool_or("is_stored").alias("is_stored"),
        )
        .filter(
            "first_arrival < last_arrival OR (is_stored AND first_arrival IS NOT NULL)"
        )
    )
    is_duplicate = expr(
        f"{key} = contested_key AND (is_stored OR {arrival} > first_arrival)"
    )
    with working_copy(conflicts_df) as materialized_conflicts_df:
        yield incoming.join(materialized_conflicts_df, is_duplicate, "left_anti")
