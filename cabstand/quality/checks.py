"""Data quality checks. Each returns its violations, so an empty result means the check passed."""

import operator
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, when

from cabstand.functions.times import year_and_month
from cabstand.operators.joins import union_all
from cabstand.plans.marts import MONTH_KEY
from cabstand.plans.staging import MAX_TRIP_MINUTES

INVALID_MEASURES = (
    "trip_distance <= 0 OR fare_amount < 0 OR total_amount < 0 OR passenger_count < 0"
)
INVALID_DURATION = f"trip_duration NOT BETWEEN 1 AND {MAX_TRIP_MINUTES}"


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that occur more than once, with their ``count``."""
    return df.filter(isnotnull(column)).groupBy(column).count().filter("count > 1")


def find_null_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null in ``columns``, naming the null column in ``column_name``."""
    null_columns_sql = ", ".join(
        f"IF({name} IS NULL, '{name}', NULL)" for name in columns
    )
    violations = df.filter(" OR ".join(f"{name} IS NULL" for name in columns))
    return violations.selectExpr(
        "*", f"explode(array_compact(array({null_columns_sql}))) AS column_name"
    )


def find_unaccepted_values(
    df: DataFrame, accepted_values: Mapping[str, Collection], by: Sequence[str] = ()
) -> DataFrame:
    """Return each unaccepted value as ``bad_value``, with its ``column_name`` and ``row_count``.

    Nulls are ignored. All columns are checked in one scan, and counts are also grouped by the
    ``by`` columns.
    """
    is_invalid = {
        name: ~col(name).isin(list(values)) for name, values in accepted_values.items()
    }
    invalid_values = [
        when(is_invalid[name], col(name).cast("string")).alias(name)
        for name in accepted_values
    ]
    violations = df.filter(reduce(operator.or_, is_invalid.values()))
    return _value_counts(violations.select(*by, *invalid_values), by, "bad_value")


def find_orphaned_keys(child: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return each orphaned foreign key as ``missing_id``, with ``column_name`` and ``row_count``.

    ``parents`` maps each foreign key column to its parent table, whose first column is the key.
    Nulls are ignored. The child is scanned once and reduced to its distinct IDs before the join.
    """
    parent_keys = union_all(
        parent.selectExpr(
            f"'{name}' AS column_name", f"{parent.columns[0]} AS missing_id"
        )
        for name, parent in parents.items()
    )
    child_key_counts = _value_counts(child.select(*parents), (), "missing_id")
    return child_key_counts.join(
        parent_keys, ["column_name", "missing_id"], "left_anti"
    )


def find_invalid_measures(trips: DataFrame) -> DataFrame:
    """Return rows with a non-positive distance, or a negative fare, total or passenger count."""
    return trips.filter(INVALID_MEASURES)


def count_invalid_durations(trips: DataFrame) -> DataFrame:
    """Count the rows per service whose ``trip_duration`` is under a minute or over a day."""
    violations = trips.filter(INVALID_DURATION)
    return violations.groupBy("service_type").agg(
        count("*").alias("trips_with_invalid_duration")
    )


def find_mart_fact_mismatches(mart: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the mart rows whose trip count differs from the fact table's.

    Months missing from the mart are not reported.
    """
    fact_counts = fact.groupBy(*year_and_month(), "service_type").count()
    return (
        mart.join(fact_counts, list(MONTH_KEY), "left")
        .selectExpr(
            *MONTH_KEY, "total_trips AS mart_trips", "coalesce(count, 0) AS fact_trips"
        )
        .withColumn("difference", col("mart_trips") - col("fact_trips"))
        .filter("difference <> 0")
    )


def _value_counts(df: DataFrame, by: Sequence[str], value_column: str) -> DataFrame:
    unpivoted_df = df.unpivot(list(by), None, "column_name", value_column).filter(
        isnotnull(value_column)
    )
    return unpivoted_df.groupBy(*by, "column_name", value_column).agg(
        count("*").alias("row_count")
    )
