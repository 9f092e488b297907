"""Product jobs that read a dataset folder and write their output to scratch storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from cabstand.products import catalogue
from cabstand.scratch import create_scratch_folder
from cabstand.sinks.parquet import write_scratch_table
from cabstand.sources.dataset import read_input


def product_fields_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each product's brand and price as JSON, and return the export with primitive types."""
    return _export_products(spark, folder).select(
        "feed_id",
        "product_index",
        catalogue.as_text("brand").alias("brand"),
        catalogue.as_number("price").alias("price"),
        catalogue.as_non_numeric_text("price").alias("price_text"),
    )


def avg_price_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the average price per brand, computed from the JSON export."""
    avg_prices = catalogue.average_price_by_brand(_export_products(spark, folder))
    stored_df = write_scratch_table(avg_prices, "avg_price_by_brand")
    return stored_df.orderBy(desc_nulls_last("avg_price"))


def _export_products(spark: SparkSession, folder: str) -> DataFrame:
    feeds = read_input(spark, folder, "product_feeds")
    return catalogue.export_fields(
        feeds, f"{create_scratch_folder(spark, 'export')}/products"
    )
