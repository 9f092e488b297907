"""Read JSON documents and extract their records."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    posexplode,
    size,
    try_parse_json,
    try_variant_get,
    when,
)

from cabstand.session import setting


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as one row with its ``file_name`` and possibly multiline ``body``."""
    files_df = spark.read.text(path, wholetext=True)
    return files_df.select("_metadata.file_name", col("value").alias("body"))


def allow_duplicate_keys(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that allows duplicate JSON keys, keeping each key's last value."""
    return setting(spark, "spark.sql.variant.allowDuplicateKeys", "true")


def explode_records(documents_df: DataFrame, array_key: str | None) -> DataFrame:
    """Return one row per object in each body's top-level ``array_key``, or the root array if None.

    ``body`` is replaced by ``record_index``, the object's zero-based position, and ``record``, a
    map of its keys to variant values. The map distinguishes a missing key from a null, and the
    variant distinguishes 7 from "7". Invalid JSON yields no rows. Build and evaluate the result
    inside :func:`allow_duplicate_keys`, or Spark treats documents with duplicate keys as invalid.
    """
    # The parser ignores text after the first value; wrapping in a two-element array detects it.
    wrapped = try_parse_json(concat(lit("["), "body", lit(",null]")))
    values = try_variant_get(wrapped, "$", "array<variant>")
    json_path = "$" if array_key is None else f'$["{array_key}"]'
    document = when(size("values") == 2, get("values", 0))
    records = try_variant_get(document, json_path, "array<map<string, variant>>")
    passthrough_cols = [name for name in documents_df.columns if name != "body"]
    return (
        documents_df.select(*passthrough_cols, values.alias("values"))
        .select(*passthrough_cols, posexplode(records).alias("record_index", "record"))
        .filter("record IS NOT NULL")
    )
