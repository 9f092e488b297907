"""Build small DataFrames from literal values: code lists, requests and calendars."""

from collections.abc import Iterable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabstand.services import SERVICE_NAMES


def inline_table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str | StructType,
    **constants: object,
) -> DataFrame:
    """Create a DataFrame from literal rows, adding a column for each of ``constants``.

    The rows are serialized with Arrow and embedded in the query plan, so the optimizer knows their
    size and no Python worker is started.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
    return df.select(
        "*", *(lit(value).alias(name) for name, value in constants.items())
    )


def explode_date_range(
    df: DataFrame, date_col: str, start: date, end: date
) -> DataFrame:
    """Repeat each row for every date from ``start`` to ``end`` inclusive, adding ``date_col``."""
    if end < start:
        raise ValueError(f"the range ends on {end}, before it begins on {start}")
    return df.withColumn(date_col, explode(sequence(lit(start), lit(end))))


def service_table(spark: SparkSession) -> DataFrame:
    """Return one row per ``service_type``."""
    return inline_table(spark, zip(SERVICE_NAMES), "service_type string")


def service_calendar(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return a row per ``service_type`` and ``pickup_date`` from ``start`` to ``end`` inclusive."""
    return explode_date_range(service_table(spark), "pickup_date", start, end)
