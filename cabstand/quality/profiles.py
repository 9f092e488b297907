"""Data profiling of raw records, before any cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
    year,
)

from cabstand.sources.literals import inline_table, service_table

_QUALITY_CONDITIONS = {
    "null_vendor": "vendor_id IS NULL",
    "null_pickup": "pickup_datetime IS NULL",
    "null_pickup_location": "pickup_location_id IS NULL",
    "null_total_amount": "total_amount IS NULL",
    "negative_fare": "fare_amount < 0",
    "negative_total": "total_amount < 0",
    "zero_or_negative_distance": "trip_distance <= 0",
    "zero_passengers": "passenger_count <= 0",
}

# The column that holds values of each data type after the table is unpivoted.
_VALUE_COLUMN_BY_TYPE = {
    "string": "text",
    "bigint": "whole",
    "double": "real",
    "timestamp_ntz": "time",
}


def year_distribution(records: DataFrame) -> DataFrame:
    """Count records by service and pickup year, sorted by both. Outlier years are clock errors."""
    grouped = records.groupBy("service_type", year("pickup_datetime").alias("year"))
    return grouped.agg(count("*").alias("trips")).orderBy(
        "service_type", asc_nulls_first("year")
    )


def quality_profile(records: DataFrame) -> DataFrame:
    """Count nulls in critical columns and invalid values per service, including empty services."""
    count_exprs = [
        expr(f"count_if({condition})").alias(name)
        for name, condition in _QUALITY_CONDITIONS.items()
    ]
    counts = records.groupBy("service_type").agg(*count_exprs)
    return (
        service_table(records.sparkSession)
        .join(counts, "service_type", "left")
        .fillna(0)
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's data type, row count, null count, exact distinct count and min/max.

    The table is scanned once, unpivoted and partially aggregated by value in each task, so
    low-cardinality columns shuffle little data and high-cardinality ones spread across all tasks.
    Types other than string, bigint, double and timestamp_ntz are profiled as strings.
    """
    stack_rows = []
    for index, (name, dtype) in enumerate(df.dtypes):
        target_type = dtype if dtype in _VALUE_COLUMN_BY_TYPE else "string"
        casts = (
            f"CAST({f'`{name}`' if value_type == target_type else 'NULL'} AS {value_type})"
            for value_type in _VALUE_COLUMN_BY_TYPE
        )
        stack_rows.append(f"{index}, {', '.join(casts)}")
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (index, {', '.join(_VALUE_COLUMN_BY_TYPE.values())})"
    is_null = expr(
        " AND ".join(f"{column} IS NULL" for column in _VALUE_COLUMN_BY_TYPE.values())
    )
    numeric_value = coalesce(col("whole").cast("double"), "real")
    column_stats = (
        df.selectExpr(stack_expr)
        .groupBy("index", *_VALUE_COLUMN_BY_TYPE.values())
        .count()
        .groupBy("index")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
            F.min("time").alias("min_time"),
            F.max("time").alias("max_time"),
        )
    )
    column_metadata = inline_table(
        df.sparkSession,
        [
            (i, name, dtype.removesuffix("_ntz"))
            for i, (name, dtype) in enumerate(df.dtypes)
        ],
        "index int, column_name string, data_type string",
    )
    profile = column_metadata.join(column_stats, "index", "left").drop("index")
    return profile.fillna(0, ["row_count", "null_count", "distinct_count"])


def schema_report(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row with a table's column count, row count and CREATE TABLE statement."""
    ddl = f"CREATE TABLE {table_name.replace('-', '_')} ({df.schema.toDDL()}) USING parquet"
    return df.agg(
        lit(table_name).alias("table_name"),
        lit(len(df.columns)).alias("column_count"),
        count("*").alias("row_count"),
        lit(ddl).alias("definition"),
    )
