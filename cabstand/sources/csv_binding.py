"""Parse CSV lines into typed trip records, by header name or by position.

Blank lines are skipped. Every other line yields a row whose ``reason`` is null if the line is
valid, and otherwise 'surplus_fields', 'missing_fields' or 'bad_value'. The caller decides whether
a malformed line fails its file, is quarantined or is ignored.

The split fields and the typed values each pass through a single-row generator. This blocks
predicate pushdown, so downstream filters reuse the values instead of reparsing the line. The steps
also keep each generated method small enough to JIT-compile, which more than doubles throughput.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType

from cabstand.functions.csv_fields import (
    ascii_lower_sql,
    is_blank_sql,
    parse_field_sql,
    split_fields_sql,
)
from cabstand.functions.file_names import file_service
from cabstand.services import FIELDS, SERVICES, Service
from cabstand.sources.csv_files import CsvFiles

_NOT_BLANK = f"NOT {is_blank_sql('line_text')}"
_SPLIT_FIELDS = f"explode(array({split_fields_sql('line_text')})) AS fields"
_UNPACK_TYPED_FIELDS = "inline_outer(typed)"


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Drop blank lines and split the rest into a ``fields`` array of strings."""
    return lines_df.filter(_NOT_BLANK).selectExpr("*", _SPLIT_FIELDS)


def parse_by_name(files: CsvFiles) -> DataFrame:
    """Parse the lines of both services' files, resolving each field by its header name.

    Case and column order are ignored, unknown columns are dropped, and fields missing from the
    header or a short line are null. Headers are joined as data, so mixed layouts are read in one
    pass. The result has the input columns, ``service_type``, all trip fields, ``reason`` and
    ``column_name``, the header name of the leftmost malformed value.
    """
    bad_positions = ", ".join(
        f"IF({_is_malformed_sql(name)}, {name}_at, NULL)" for name in FIELDS
    )
    return (
        split_lines(files.lines)
        .join(_field_positions(files.headers), "file_name")
        .selectExpr("*", *(f"get(fields, {name}_at) AS {name}_text" for name in FIELDS))
        .selectExpr(
            "*", _typed_fields_sql({name: dtype for name, (dtype, _) in FIELDS.items()})
        )
        .selectExpr("*", _UNPACK_TYPED_FIELDS)
        .selectExpr(
            "*", f"least({bad_positions}) AS bad_at", "size(fields) > width AS surplus"
        )
        .selectExpr(
            *files.lines.columns,
            "service_type",
            *FIELDS,
            "IF(surplus, 'surplus_fields', IF(bad_at IS NULL, NULL, 'bad_value')) AS reason",
            "IF(surplus, NULL, get(names, bad_at)) AS column_name",
        )
    )


def select_service_columns(
    df: DataFrame, service: Service, *leading_cols: str
) -> DataFrame:
    """Select ``leading_cols`` and the service's raw columns from :func:`parse_by_name` output."""
    return df.selectExpr(
        *leading_cols, *(f"{f} AS {service.column(f)}" for f in service.fields)
    )


def parse_by_position(
    lines_df: DataFrame, service: Service, ignore_surplus: bool = False
) -> DataFrame:
    """Parse one service's lines using its standard column order, ignoring the header.

    The result has ``file_name``, the service's raw columns and ``reason``.
    """
    projections = _positional_projections(service, ignore_surplus)
    return reduce(
        lambda df, exprs: df.selectExpr(*exprs), projections, split_lines(lines_df)
    )


def valid_lines_sql(lines_query: str, service: Service) -> str:
    """Build view SQL for the valid rows of :func:`parse_by_position` over ``lines_query``."""
    query = f"SELECT *, {_SPLIT_FIELDS} FROM ({lines_query}) WHERE {_NOT_BLANK}"
    for exprs in _positional_projections(service, ignore_surplus=False):
        query = f"SELECT {', '.join(exprs)} FROM ({query})"
    columns = ", ".join([*service.schema.names, "file_name"])
    return f"SELECT {columns} FROM ({query}) WHERE reason IS NULL"


def _positional_projections(service: Service, ignore_surplus: bool) -> list[list[str]]:
    types = {field.name: field.dataType for field in service.schema}
    error_conditions = {
        "missing_fields": f"size(fields) < {len(types)}",
        "surplus_fields": "FALSE" if ignore_surplus else f"size(fields) > {len(types)}",
        "bad_value": " OR ".join(map(_is_malformed_sql, types)),
    }
    when_clauses = " ".join(
        f"WHEN {cond} THEN '{name}'" for name, cond in error_conditions.items()
    )
    return [
        [
            "*",
            *(
                f"get(fields, {index}) AS {name}_text"
                for index, name in enumerate(types)
            ),
        ],
        ["*", _typed_fields_sql(types)],
        ["*", _UNPACK_TYPED_FIELDS],
        ["file_name", *types, f"CASE {when_clauses} END AS reason"],
    ]


def _field_positions(headers_df: DataFrame) -> DataFrame:
    """Return each field's column index per file as ``{name}_at``; negative or null if missing."""

    def position_sql(field: str) -> str:
        when_clauses = " ".join(
            f"WHEN '{service.name}' THEN '{service.column(field)}'"
            for service in SERVICES
            if field in service.fields
        )
        return f"int(array_position(names, CASE service_type {when_clauses} END)) - 1 AS {field}_at"

    return headers_df.select(
        "file_name",
        file_service("file_name").alias("service_type"),
        expr(split_fields_sql(ascii_lower_sql("header_line"))).alias("names"),
    ).selectExpr("*", "size(names) AS width", *map(position_sql, FIELDS))


def _typed_fields_sql(types: Mapping[str, DataType]) -> str:
    """Build SQL that parses the ``{name}_text`` columns for :data:`_UNPACK_TYPED_FIELDS`."""
    exprs = (
        f"{parse_field_sql(f'{name}_text', dtype)} AS {name}"
        for name, dtype in types.items()
    )
    return f"array(struct({', '.join(exprs)})) AS typed"


def _is_malformed_sql(name: str) -> str:
    return f"({name} IS NULL AND {name}_text <> '')"
