"""Streaming data quality checks for CSV lines."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cabstand.scratch import working_copy
from cabstand.sinks.parquet import read_loads, write_load
from cabstand.sources.csv_binding import parse_by_name
from cabstand.sources.csv_files import CsvFiles
from cabstand.streaming.arrivals import checkpointed_writer

_COUNTS = {
    "good_lines": "reason IS NULL",
    "bad_lines": "reason IS NOT NULL",
    "null_vendor": "reason IS NULL AND vendorid IS NULL",
    "null_pickup": "reason IS NULL AND pickup_datetime IS NULL",
    "negative_fare": "reason IS NULL AND fare_amount < 0",
    "zero_or_negative_distance": "reason IS NULL AND trip_distance <= 0",
}

_QUARANTINE = "line_id bigint, file_name string, reason string, column_name string, line_text string"


def quality_stream(
    lines_df: DataFrame, read_headers: Callable[[], DataFrame], folder: str
) -> DataStreamWriter:
    """Validate streamed lines against their file headers, store counts and quarantine bad lines.

    Each micro-batch is parsed once and aggregated to one row per malformed line and one per file
    for its valid lines. Both tables are written by batch ID, so replays are idempotent. Headers are
    reloaded for each batch; a file's header must be available before its lines arrive.
    """
    error_cols = [
        expr(f"IF(reason IS NULL, NULL, {c}) AS {c}") for c in ("line_id", "line_text")
    ]

    def validate_batch(batch_df: DataFrame, batch_id: int) -> None:
        results_df = (
            parse_by_name(CsvFiles(read_headers(), batch_df).spread())
            .groupBy("file_name", "reason", "column_name", *error_cols)
            .agg(
                *(expr(f"count_if({cond}) AS {name}") for name, cond in _COUNTS.items())
            )
        )
        with working_copy(results_df) as materialized_df:
            quarantine_df = materialized_df.filter("reason IS NOT NULL").drop(*_COUNTS)
            write_load(quarantine_df, f"{folder}/quarantine", batch_id)
            write_load(
                _sum_counts_per_file(materialized_df), f"{folder}/counts", batch_id
            )

    return checkpointed_writer(lines_df, folder).foreachBatch(validate_batch)


def read_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the cumulative data quality counts per file."""
    schema = ", ".join(["file_name string", *(f"{name} bigint" for name in _COUNTS)])
    return _sum_counts_per_file(
        read_loads(spark, f"{folder}/counts", StructType.fromDDL(schema))
    )


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read all quarantined lines with their rejection reason and batch ID."""
    return read_loads(spark, f"{folder}/quarantine", StructType.fromDDL(_QUARANTINE))


def _sum_counts_per_file(counts: DataFrame) -> DataFrame:
    return counts.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in _COUNTS)
    )
