"""Extract selected product fields from JSON documents and compute average prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    lit,
    to_json,
    try_element_at,
    try_sum,
    try_variant_get,
    when,
    zeroifnull,
)

from cabstand.functions.csv_fields import is_plain_decimal_sql
from cabstand.sources.json_documents import explode_records, allow_duplicate_keys

DEFAULT_FIELDS = ("brand", "price")
MISSING_FIELD_VALUE = "N/A"


def extract_fields(
    documents: DataFrame, fields: Sequence[str] = DEFAULT_FIELDS
) -> DataFrame:
    """Return one row per product, with its ``product_index`` and ``fields`` as variant columns.

    A missing key becomes 'N/A', whereas an explicit null stays null.
    """
    products = explode_records(documents, "products").withColumnRenamed(
        "record_index", "product_index"
    )
    metadata_columns = [name for name in products.columns if name != "record"]
    default_value = lit(MISSING_FIELD_VALUE).cast("variant")
    field_columns = [
        coalesce(try_element_at("record", lit(f)), default_value).alias(f)
        for f in fields
    ]
    return products.select(*metadata_columns, *field_columns)


def export_fields(
    documents: DataFrame, folder: str, fields: Sequence[str] = DEFAULT_FIELDS
) -> DataFrame:
    """Write the output of :func:`extract_fields` to a new folder as JSON Lines and read it back.

    Null fields are included in the export.
    """
    with allow_duplicate_keys(documents.sparkSession):
        products = extract_fields(documents, fields)
        products.write.json(folder, ignoreNullFields=False)
    return documents.sparkSession.read.schema(products.schema).json(folder)


def as_text(field: str) -> Column:
    """Cast a variant field to a string, preserving nulls."""
    return try_variant_get(field, "$", "string")


def as_number(field: str, number_type: str = "double") -> Column:
    """Return a variant field as a number if it is numeric or a plain decimal string, else null."""
    is_plain_decimal = expr(
        is_plain_decimal_sql(f"try_variant_get(`{field}`, '$', 'string')")
    )
    is_number = to_json(field).rlike("^-?[0-9]")
    return when(is_plain_decimal | is_number, try_variant_get(field, "$", number_type))


def as_non_numeric_text(field: str) -> Column:
    """Return a variant field's value if it is a string other than a plain decimal, else null."""
    is_string = to_json(field).startswith('"')
    return when(is_string & as_number(field).isNull(), as_text(field))


def average_price_by_brand(products: DataFrame) -> DataFrame:
    """Average each brand's numeric prices, rounding half away from zero to cents.

    Prices are summed as decimals of scale 22 and integer-divided into cents, so the mean is rounded
    only once. Totals that overflow the decimal type fall back to double arithmetic; at that
    magnitude a double result cannot represent cents anyway.
    """
    price = as_number("price")
    decimal_price = as_number("price", "decimal(37,22)")
    brand_totals = products.groupBy(as_text("brand").alias("brand")).agg(
        count(price).cast("decimal(14,0)").alias("n"),
        try_sum(decimal_price).try_cast("decimal(37,22)").alias("exact"),
        zeroifnull(F.sum(when(decimal_price.isNull(), price))).alias("huge"),
        F.sum(price).alias("rough"),
    )
    mean_cents_sql = "int(sign(exact)) * ((abs(exact) + n * 0.005) DIV (n * 0.01))"
    fallback_mean_sql = "round(try_divide(coalesce(exact + huge, rough), n), 2)"
    mean_sql = f"IF(huge = 0 AND exact IS NOT NULL, {mean_cents_sql} / 100, {fallback_mean_sql})"
    return brand_totals.selectExpr("brand", f"{mean_sql} AS avg_price")
