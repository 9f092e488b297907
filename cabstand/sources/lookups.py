"""Read and export the zone and payment lookup tables, stored as CSV or Parquet."""

from pyspark.sql import DataFrame, SparkSession

from cabstand import filesystem

LOOKUP_SCHEMAS = {
    "zone_lookup": "locationid bigint, borough string, zone string, service_zone string",
    "payment_lookup": "payment_type bigint, description string",
}

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_lookup(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a lookup with its declared schema from ``{name}.parquet``, or else ``{name}.csv``.

    In the CSV file only an unquoted empty field is null, since 'NA' and 'N/A' are real zone names.
    A value that can't be parsed as its type fails the read.
    """
    reader = spark.read.schema(LOOKUP_SCHEMAS[name])
    if filesystem.exists(spark, f"{input_dir}/{name}.parquet"):
        return reader.parquet(f"{input_dir}/{name}.parquet")
    # By default Spark also reads "" as null; a null sentinel that never occurs prevents that.
    csv_reader = reader.options(
        **_CSV_OPTIONS, multiLine=True, nullValue="\x00", mode="FAILFAST"
    )
    return csv_reader.csv(f"{input_dir}/{name}.csv")


def export_lookup(lookup_df: DataFrame, output_dir: str, name: str) -> None:
    """Write a lookup as CSV with a header, in the format that :func:`read_lookup` expects."""
    lookup_df.write.options(**_CSV_OPTIONS).csv(f"{output_dir}/{name}.csv")
