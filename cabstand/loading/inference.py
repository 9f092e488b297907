"""Infer the schemas of CSV files and report how they drift from the standard schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    bit_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    format_string,
    lit,
    nullifzero,
    posexplode,
    sort_array,
    struct,
    substring_index,
    translate,
    when,
)
from pyspark.sql.types import LongType, TimestampNTZType

from cabstand.functions.csv_fields import (
    ascii_lower_sql,
    is_plain_decimal_sql,
    parse_field_sql,
    split_fields_sql,
)
from cabstand.functions.file_names import file_service
from cabstand.services import SERVICES
from cabstand.sources.csv_binding import split_lines
from cabstand.sources.csv_files import CsvFiles

# Each value gets a bitmask of its compatible types. A column's inferred type is the first one that
# is compatible with all of its values.
_TYPE_FLAGS = {"bigint": 1, "double": 2, "timestamp": 4}


def infer_columns(files: CsvFiles) -> DataFrame:
    """Return the inferred type, standard schema position, and row and null counts per file column.

    Uses every line with the same number of fields as the header, without sampling.
    """
    headers_df = files.headers.selectExpr(
        "file_name", f"{split_fields_sql('header_line')} AS names"
    )
    field_counts_df = headers_df.selectExpr("file_name", "size(names) AS width")
    column_stats_df = (
        split_lines(files.lines)
        .join(field_counts_df, "file_name")
        .filter("size(fields) = width")
        .select("file_name", posexplode("fields").alias("index", "value"))
        .groupBy("file_name", "index")
        .agg(
            count("*").alias("row_count"),
            count_if(col("value") == "").alias("null_count"),
            bit_and(_compatible_types_mask("value")).alias("fits"),
        )
    )
    type_cases_sql = " ".join(
        f"WHEN fits & {bit} > 0 THEN '{name}'" for name, bit in _TYPE_FLAGS.items()
    )
    return (
        headers_df.select(
            "file_name", posexplode("names").alias("index", "column_name")
        )
        .join(column_stats_df, ["file_name", "index"], "left")
        .select(
            "file_name",
            (col("index") + 1).alias("column_position"),
            "column_name",
            expr(f"CASE {type_cases_sql} ELSE 'string' END").alias("inferred_type"),
            _standard_position().alias("standard_position"),
            "row_count",
            "null_count",
        )
        .fillna(0, ["row_count", "null_count"])
    )


def generate_table_ddl(columns_df: DataFrame) -> DataFrame:
    """Generate a ``CREATE TABLE`` statement per file from the output of :func:`infer_columns`."""
    quoted_name = "concat('`', replace(column_name, '`', '``'), '`')"
    sql_type = "replace(inferred_type, 'timestamp', 'timestamp_ntz')"
    column_def = struct(
        "column_position", expr(f"concat({quoted_name}, ' ', {sql_type})").alias("text")
    )
    table_name = translate(substring_index("file_name", ".", 1), "-", "_")
    column_defs = array_join(sort_array(collect_list(column_def))["text"], ", ")
    statement = format_string(
        "CREATE TABLE %s (%s) USING parquet", table_name, column_defs
    )
    return columns_df.groupBy("file_name").agg(statement.alias("table_definition"))


def _compatible_types_mask(value: str) -> Column:
    is_integer = f"NOT contains({value}, '.') AND {parse_field_sql(value, LongType())} IS NOT NULL"
    return expr(f"""CASE
            WHEN {value} = '' THEN NULL
            WHEN {is_integer} THEN {_TYPE_FLAGS["bigint"] | _TYPE_FLAGS["double"]}
            WHEN {is_plain_decimal_sql(value)} THEN {_TYPE_FLAGS["double"]}
            WHEN {parse_field_sql(value, TimestampNTZType())} IS NOT NULL THEN {_TYPE_FLAGS["timestamp"]}
            ELSE 0
        END""")


def _standard_position() -> Column:
    service_columns = [
        when(file_service("file_name") == s.name, lit(s.schema.names)) for s in SERVICES
    ]
    position = array_position(
        coalesce(*service_columns), expr(ascii_lower_sql("column_name"))
    )
    return nullifzero(position).cast("int")
