"""Read raw Parquet trip records and map both services to a canonical schema.

A directory stores a service's records either as one table, ``{service}_trips.parquet``, whose
``source_file`` column identifies each row's monthly file, or as individual monthly files at
``{service}/{stem}.parquet``.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cabstand import filesystem
from cabstand.functions.file_names import expected_file_prefix, source_file_name_sql
from cabstand.operators.joins import union_all
from cabstand.services import FIELDS, SERVICES, Service
from cabstand.session import map_concurrently

_CANONICAL_NAMES = {
    "vendorid": "vendor_id",
    "ratecodeid": "rate_code_id",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}

_CANONICAL_TYPES = {
    "source_file": "string",
    **{name: data_type.simpleString() for name, (data_type, _) in FIELDS.items()},
    "airport_fee": "double",
}

_MONTH_PATH_PATTERN = re.compile(r".*_tripdata_[^/]*[.]parquet|.*")


def table_path(base_dir: str, service: Service) -> str:
    """Return the path of the service's consolidated trip table under ``base_dir``."""
    return f"{base_dir}/{service.name}_trips.parquet"


def source_file_sql(service: Service) -> str:
    """Build SQL for the name of a row's monthly source file, without extensions."""
    return f"substring_index({source_file_name_sql(service.name)}, '.', 1)"


def read_raw(spark: SparkSession, input_dir: str, service: Service) -> DataFrame:
    """Read a service's records with its declared schema, from its table or its monthly files."""
    if filesystem.exists(spark, table_path(input_dir, service)):
        return spark.read.schema(service.parquet_schema).parquet(
            table_path(input_dir, service)
        )
    return read_months(spark, list_month_paths(spark, input_dir, service), service)


def read_months(
    spark: SparkSession, paths: Sequence[str], service: Service, *extra_exprs: str
) -> DataFrame:
    """Read monthly files or their part files, casting each stored schema to the declared one.

    ``extra_exprs`` are additional select expressions, which may reference the files' ``_metadata``.
    """
    paths_by_schema = group_paths_by_schema(spark, paths) or {
        service.parquet_schema: []
    }
    return union_all(
        spark.read.schema(stored_schema)
        .parquet(*group_paths)
        .selectExpr(*declared_columns_sql(service, stored_schema), *extra_exprs)
        for stored_schema, group_paths in paths_by_schema.items()
    )


def read_with_stored_schema(
    spark: SparkSession, input_dir: str, service: Service
) -> dict[str, DataFrame]:
    """Read a service's table, or else each monthly file, with its stored schema, keyed by stem."""
    table = table_path(input_dir, service)
    paths = (
        [table]
        if filesystem.exists(spark, table)
        else list_month_paths(spark, input_dir, service)
    )
    dfs = map_concurrently(spark, lambda path: spark.read.parquet(path), paths)
    return dict(zip(map(stem_of, paths), dfs, strict=True))


def stem_of(path: str) -> str:
    """Return the name of a table or monthly file, without its directory or extensions."""
    return path.rpartition("/")[2].partition(".")[0]


def list_month_paths(
    spark: SparkSession, input_dir: str, service: Service
) -> list[str]:
    """List the paths of a service's monthly Parquet files under ``input_dir``."""
    service_dir = f"{input_dir}/{service.name}"
    if not filesystem.exists(spark, service_dir):
        raise FileNotFoundError(f"{input_dir} holds no {service.name} trips")
    names = filesystem.find(spark, service_dir, f"{service.name}_tripdata_*.parquet")
    return [f"{service_dir}/{name}" for name in names]


def group_paths_by_schema(
    spark: SparkSession, paths: Sequence[str]
) -> dict[StructType, list[str]]:
    """Group the paths of monthly Parquet files, or their part files, by each month's schema.

    Schemas drift between months, and Parquet can't be read as a type it wasn't written in.
    Files with the same stored schema are therefore scanned together and then cast.
    """
    by_month = defaultdict(list)
    by_schema = defaultdict(list)
    for path in paths:
        by_month[_MONTH_PATH_PATTERN.match(path)[0]].append(path)
    schemas = map_concurrently(
        spark, lambda parts: spark.read.parquet(parts[0]).schema, by_month.values()
    )
    for parts, schema in zip(by_month.values(), schemas, strict=True):
        by_schema[schema] += parts
    return by_schema


def declared_columns_sql(service: Service, stored_schema: StructType) -> list[str]:
    """Build the select list that casts monthly files to the service's declared Parquet schema.

    Matching is case-insensitive, missing columns are null, and ``source_file`` comes from the path.
    """
    exprs = {name.lower(): f"`{name}`" for name in stored_schema.names}
    exprs["source_file"] = source_file_sql(service)
    return [
        f"CAST({exprs.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in service.parquet_schema
    ]


def canonical_columns_sql(service: Service, input_cols: Sequence[str]) -> list[str]:
    """Build the select list for :func:`to_canonical_schema`, given a table's columns."""
    available_cols = {name.lower() for name in input_cols}
    exprs = [f"'{service.name}' AS service_type"]
    for field, type_name in _CANONICAL_TYPES.items():
        source = service.column(field)
        if field not in service.fields and source not in available_cols:
            source = "NULL"
        exprs.append(
            f"try_cast({source} AS {type_name}) AS {_CANONICAL_NAMES.get(field, field)}"
        )
    return [*exprs, "passenger_count > 0 AS has_passengers"]


def to_canonical_schema(
    raw_df: DataFrame, service: Service, *passthrough_cols: str
) -> DataFrame:
    """Map a service's records to the canonical schema, tagged with ``service_type``.

    Codes and passenger counts are cast to integers, and columns that the service lacks are null.
    ``has_passengers`` is true even if a positive count overflows the cast. No rows are dropped or
    values cleaned. Additional columns are retained only if listed in ``passthrough_cols``.
    """
    return raw_df.selectExpr(
        *canonical_columns_sql(service, raw_df.columns), *passthrough_cols
    )


def unite(raw_by_service: Mapping[Service, DataFrame]) -> DataFrame:
    """Union the records of several services in the canonical schema."""
    return union_all(
        to_canonical_schema(df, service) for service, df in raw_by_service.items()
    )


def split_by_file_month(
    df: DataFrame, cutoff_month: str
) -> tuple[DataFrame, DataFrame]:
    """Split records by source file month: through ``cutoff_month`` (``YYYY-MM``), and after it."""
    is_within_cutoff = col("source_file") <= expected_file_prefix(cutoff_month)
    return df.filter(is_within_cutoff), df.filter(~is_within_cutoff)


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all raw records of both services from ``input_dir`` in the canonical schema."""
    return unite({service: read_raw(spark, input_dir, service) for service in SERVICES})
