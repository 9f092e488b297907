"""The four dimension tables of the star schema."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.functions.codes import RATE_CODES, vendor_name
from cabstand.sources.literals import inline_table


def dim_vendor(trips_df: DataFrame) -> DataFrame:
    """Return the distinct vendor IDs in the trips, including null, with their names."""
    return (
        trips_df.select("vendor_id").distinct().withColumn("vendor_name", vendor_name())
    )


def dim_zones(zone_lookup_df: DataFrame) -> DataFrame:
    """Return one row per location ID. Zone names are not unique, so only the ID is a key."""
    return zone_lookup_df.selectExpr(
        "locationid AS location_id", "borough", "zone", "service_zone"
    )


def dim_payment_type(payment_lookup_df: DataFrame) -> DataFrame:
    """Return one row per payment type code."""
    return payment_lookup_df.selectExpr(
        "payment_type AS payment_type_id", "description AS payment_type_description"
    )


def dim_rate_code(spark: SparkSession) -> DataFrame:
    """Return one row per rate code in the static ``RATE_CODES`` mapping."""
    return inline_table(
        spark,
        [
            (code, description, group)
            for code, (description, group) in RATE_CODES.items()
        ],
        "rate_code_id bigint, rate_code_description string, rate_code_group string",
    )


def with_zone(df: DataFrame, zones_df: DataFrame, prefix: str = "pickup") -> DataFrame:
    """Add ``{prefix}_borough``, ``{prefix}_zone`` and ``{prefix}_service_zone``.

    The columns are null for unmatched location IDs. The join has no hint: Spark broadcasts the
    dimension if its files are small enough, and shuffles otherwise.
    """
    prefixed_zones_df = zones_df.toDF(
        *(f"{prefix}_{column}" for column in zones_df.columns)
    )
    return df.join(prefixed_zones_df, f"{prefix}_location_id", "left")
