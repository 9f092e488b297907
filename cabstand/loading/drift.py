"""Consolidate monthly Parquet files with schema drift and report any resulting data loss.

Each month is read with its own file's schema and cast independently, so months do not affect each
other. A value is preserved if it is valid for its declared type, regardless of its stored type.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, expr, lit, map_from_arrays, struct
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cabstand.functions.amounts import exact_sum
from cabstand.functions.csv_fields import parse_field_sql
from cabstand.operators.joins import union_all
from cabstand.scratch import materialize
from cabstand.services import SERVICES, Service
from cabstand.session import map_concurrently, setting
from cabstand.sinks.parquet import write_table
from cabstand.sources.literals import inline_table
from cabstand.sources.trips import (
    group_paths_by_schema,
    list_month_paths,
    source_file_sql,
    stem_of,
)

_COLUMN_TYPES_SCHEMA = (
    "source_file string, column_name string, stored_type string, declared_type string"
)


def consolidate_months(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write each service's months to a new table ``{target}/{service}_tripdata``; return a report.

    Each table has the service's standard schema plus ``source_file``. Column names are matched
    case-insensitively, using the first match. Missing columns are null and unknown ones are dropped.

    The report has one row per month and column in either the file or the standard schema. It lists
    the stored and declared types, the month's row count, the numbers of preserved and lost values,
    and the sum of the preserved values.
    """
    # Spark needs case sensitivity enabled to read a file with column names that differ only by case.
    with setting(spark, "spark.sql.caseSensitive", "true"):
        report_dfs = map_concurrently(
            spark, lambda s: _consolidate_service(spark, source, target, s), SERVICES
        )
        return materialize(union_all(report_dfs))


def _consolidate_service(
    spark: SparkSession, source: str, target: str, service: Service
) -> DataFrame:
    paths_by_schema = group_paths_by_schema(
        spark, list_month_paths(spark, source, service)
    ) or {service.schema: []}
    source_dfs = [
        spark.read.schema(schema).parquet(*paths)
        for schema, paths in paths_by_schema.items()
    ]
    combined_df = union_all(_cast_to_declared_schema(df, service) for df in source_dfs)
    target_df = write_table(combined_df, f"{target}/{service.name}_tripdata")
    preserved_count_sql = "zeroifnull(kept[column_name].n)"
    return (
        inline_table(
            spark, _column_types(paths_by_schema, service), _COLUMN_TYPES_SCHEMA
        )
        .join(
            union_all(_source_counts(df, service) for df in source_dfs),
            "source_file",
            "left",
        )
        .join(_target_stats(target_df, service), "source_file", "left")
        .selectExpr(
            *StructType.fromDDL(_COLUMN_TYPES_SCHEMA).names,
            "zeroifnull(row_count) AS row_count",
            f"{preserved_count_sql} AS kept_values",
            f"zeroifnull(filled[column_name]) - {preserved_count_sql} AS lost_values",
            "kept[column_name].total AS value_sum",
        )
    )


def _cast_to_declared_schema(source_df: DataFrame, service: Service) -> DataFrame:
    stored_fields = _fields_by_name(source_df.schema)
    cast_exprs = (
        f"CAST({_safe_cast_sql(stored_fields[f.name], f.dataType) if f.name in stored_fields else 'NULL'}"
        f" AS {f.dataType.simpleString()}) AS {f.name}"
        for f in service.schema
    )
    return source_df.selectExpr(
        *cast_exprs, f"{source_file_sql(service)} AS source_file"
    )


def _safe_cast_sql(stored_field: StructField, declared_type: DataType) -> str:
    """Build SQL that returns the stored value if it is valid for the declared type, else null."""
    column = _quote_identifier(stored_field.name)
    match stored_field.dataType, declared_type:
        case (_, StringType()) | (TimestampNTZType(), TimestampNTZType()):
            return column
        case StringType(), _:
            return parse_field_sql(column, declared_type)
        case IntegralType(), NumericType():
            return column
        case FractionalType(), LongType():
            return f"IF({column} % 1 = 0 AND {column} < {2**63}, try_cast({column} AS bigint), NULL)"
        case FractionalType(), DoubleType():
            return f"IF(abs({column}) < double('inf'), {column}, NULL)"
        case TimestampType(), TimestampNTZType():
            return f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01')"
    return "NULL"


def _column_types(
    paths_by_schema: Mapping[StructType, list[str]], service: Service
) -> Iterator[tuple]:
    def get_type_names(schema: StructType) -> dict[str, str]:
        fields = _fields_by_name(schema).items()
        return {
            name: field.dataType.simpleString().removesuffix("_ntz")
            for name, field in fields
        }

    declared_types = get_type_names(service.schema)
    for stored_types, paths in zip(
        map(get_type_names, paths_by_schema), paths_by_schema.values()
    ):
        for name in declared_types | stored_types:
            yield from (
                (stem_of(p), name, stored_types.get(name), declared_types.get(name))
                for p in paths
            )


def _source_counts(source_df: DataFrame, service: Service) -> DataFrame:
    """Return each month's ``row_count`` and a ``filled`` map of non-null counts by column."""
    stored_fields = _fields_by_name(source_df.schema)
    counts = array(
        *(count(_quote_identifier(field.name)) for field in stored_fields.values())
    )
    return source_df.groupBy(expr(source_file_sql(service)).alias("source_file")).agg(
        count("*").alias("row_count"),
        map_from_arrays(lit(list(stored_fields)), counts).alias("filled"),
    )


def _target_stats(target_df: DataFrame, service: Service) -> DataFrame:
    """Return a ``kept`` map per month with the non-null count and sum of each target column."""
    column_stats = []
    for field in service.schema:
        total = (
            exact_sum(field.name)
            if isinstance(field.dataType, NumericType)
            else lit(None)
        )
        column_stats.append(
            struct(count(field.name), total).cast("struct<n: long, total: double>")
        )
    stats_by_column = map_from_arrays(lit(service.schema.names), array(*column_stats))
    return target_df.groupBy("source_file").agg(stats_by_column.alias("kept"))


def _fields_by_name(schema: StructType) -> dict[str, StructField]:
    return {field.name.lower(): field for field in reversed(schema.fields)}


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
