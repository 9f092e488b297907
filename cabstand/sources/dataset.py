"""Readers for the tables in a dataset directory other than trips and lookups."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.sources.csv_files import CsvFiles
from cabstand.sources.months import MonthlyFile

TABLE_SCHEMAS = {
    "csv_files": "file_name string, header_line string",
    "csv_lines": "line_id bigint, file_name string, line_text string",
    "load_runs": "run_id bigint, service_type string, file_year int, file_month int",
    "product_feeds": "feed_id bigint, body string",
}


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the table ``{name}.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")


def read_csv_deliveries(spark: SparkSession, input_dir: str) -> CsvFiles:
    """Read the monthly CSV files that were delivered as tables of raw text lines."""
    return CsvFiles(
        read_input(spark, input_dir, "csv_files"),
        read_input(spark, input_dir, "csv_lines"),
    )


def read_load_queue(spark: SparkSession, input_dir: str) -> dict[int, MonthlyFile]:
    """Collect load requests, keyed and sorted by run ID. There is one per request, not per trip."""
    runs = sorted(read_input(spark, input_dir, "load_runs").collect())
    return {
        run_id: MonthlyFile(service, year, month)
        for run_id, service, year, month in runs
    }
