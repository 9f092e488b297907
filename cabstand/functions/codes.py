"""Column expressions and SQL functions that map trip record codes to readable labels."""

from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

# Labels for vendor IDs, trip types and store-and-forward flags.
VENDORS = {1: "Creative Mobile Technologies", 2: "VeriFone Inc.", 4: "Unknown/Other"}
TRIP_TYPES = {1: "Street-hail", 2: "Dispatch"}
FLAGS = {"Y": "Store and forward trip", "N": "Direct trip"}

# Rate code -> (description, group).
RATE_CODES = {
    1: ("Standard rate", "Standard"),
    2: ("JFK", "Airport"),
    3: ("Newark", "Airport"),
    4: ("Nassau or Westchester", "Outer zone"),
    5: ("Negotiated fare", "Special"),
    6: ("Group ride", "Special"),
    99: ("Unknown", "Unknown"),
}

STANDARD_RATE = 1
CARD_PAYMENT = 1

_CASE_INSENSITIVE_FLAGS = FLAGS | {flag.lower(): label for flag, label in FLAGS.items()}

# Decoder name -> (argument type, labels, default label for unmapped values).
_DECODERS: dict[str, tuple[str, Mapping, str | None]] = {
    "vendor_name": ("BIGINT", VENDORS, None),
    "trip_type_description": ("BIGINT", TRIP_TYPES, "Unknown"),
    "store_and_fwd_description": ("STRING", _CASE_INSENSITIVE_FLAGS, "Unknown"),
}


def vendor_name(vendor_id: str = "vendor_id") -> Column:
    """Return the vendor name, or null for an unmapped ID."""
    return expr(_decoder_sql("vendor_name", vendor_id))


def trip_type_description(trip_type: str = "trip_type") -> Column:
    """Return the trip type label, or 'Unknown' for null and unmapped types."""
    return expr(_decoder_sql("trip_type_description", trip_type))


def store_and_fwd_description(flag: str = "store_and_fwd_flag") -> Column:
    """Return the store-and-forward label, ignoring case. Flags with whitespace map to 'Unknown'."""
    return expr(_decoder_sql("store_and_fwd_description", flag))


def register_decoders(spark: SparkSession) -> None:
    """Register the decoders as SQL functions. Spark inlines them, avoiding Python UDF overhead."""
    for name, (code_type, _, _) in _DECODERS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(code {code_type}) RETURNS STRING"
            f" RETURN {_decoder_sql(name, 'code')}"
        )


def _decoder_sql(name: str, code: str) -> str:
    code_type, labels, default = _DECODERS[name]
    branches = " ".join(
        f"WHEN {value!r} THEN {label!r}" for value, label in labels.items()
    )
    default_sql = repr(default) if default else "NULL"
    return f"CASE try_cast({code} AS {code_type}) {branches} ELSE {default_sql} END"
