"""External tables for querying raw trip files in place."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from cabstand import filesystem
from cabstand.functions.amounts import exact_sum
from cabstand.plans.staging import DEFAULT_YEARS, Years
from cabstand.services import Service
from cabstand.sinks.catalog import Database
from cabstand.sources.csv_binding import valid_lines_sql
from cabstand.sources.csv_files import lines_sql, line_columns_sql
from cabstand.sources.trips import (
    group_paths_by_schema,
    declared_columns_sql,
    list_month_paths,
    table_path,
)


def get_external_table_name(service: Service) -> str:
    """Return the external table name for a service's raw trips."""
    return f"external_{service.name}_tripdata"


def create_external_csv_table(
    database: Database, lake_path: str, service: Service, years: Years = DEFAULT_YEARS
) -> str:
    """Register a view over the service's CSV files for ``years``, and return its qualified name.

    No data is copied. An external text table exposes the lines in the service's folder under
    ``lake_path``, and the view parses them by position and drops invalid ones. The view filters by path,
    so Spark prunes files before opening them. New files appear after ``REFRESH TABLE {name}_lines``.
    """
    name = get_external_table_name(service)
    folder = f"{lake_path}/{service.name}"
    filesystem.make_dirs(database.spark, folder)
    schema = StructType().add("value", "string")
    database.replace_external(
        f"{name}_lines", folder, "text", schema, recursiveFileLookup="true"
    )
    year_pattern = "|".join(map(str, years))
    scan_sql = (
        f"(SELECT {', '.join(line_columns_sql(service))}"
        f" FROM {database.qualified(name)}_lines WHERE _metadata.file_path"
        f" RLIKE '/{service.name}/{service.name}_tripdata_({year_pattern})-[0-9]+[.]csv')"
    )
    database.replace_view(name, valid_lines_sql(lines_sql(scan_sql), service))
    return database.qualified(name)


def create_external_parquet_table(
    database: Database, folder: str, service: Service
) -> str:
    """Register the service's raw table, or else its current monthly files; return the qualified name."""
    spark = database.spark
    name = f"{service.name}_trips"
    if filesystem.exists(spark, raw_path := table_path(folder, service)):
        database.replace_external(name, raw_path, "parquet", service.parquet_schema)
        return database.qualified(name)
    queries = []
    paths_by_schema = group_paths_by_schema(
        spark, list_month_paths(spark, folder, service)
    )
    for index, (file_schema, paths) in enumerate(paths_by_schema.items()):
        group_table_name = f"{name}_{index}"
        database.replace_external(
            group_table_name,
            filesystem.build_glob_pattern(paths),
            "parquet",
            file_schema,
        )
        columns = ", ".join(declared_columns_sql(service, file_schema))
        queries.append(f"SELECT {columns} FROM {database.qualified(group_table_name)}")
    if not queries:
        raise FileNotFoundError(
            f"{folder} holds no monthly Parquet files of {service.name} trips"
        )
    database.replace_view(f"{name}_monthly", " UNION ALL ".join(queries))
    return database.qualified(f"{name}_monthly")


def preview_table(df: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows to check that a table reads correctly."""
    return df.limit(num_rows)


def summarize_files(df: DataFrame, service: Service) -> DataFrame:
    """Return the row count, first and last pickup, and total amount for each file of a CSV table."""
    pickup_column = service.column("pickup_datetime")
    return df.groupBy(
        lit(get_external_table_name(service)).alias("table_name"), "file_name"
    ).agg(
        count("*").alias("row_count"),
        F.min(pickup_column).alias("first_pickup"),
        F.max(pickup_column).alias("last_pickup"),
        exact_sum("total_amount").alias("total_amount"),
    )
