"""Trip hash keys: the fact table's surrogate key and the two load fingerprints."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, concat_ws, expr, lit, md5

from cabstand.services import Service

_DECIMAL_FORMAT = "0." + "#" * 30


def surrogate_key(columns: Sequence[str]) -> Column:
    """Return a non-null MD5 hex digest of the given ID and timestamp columns."""
    return _hex_md5([_text(column) for column in columns], "|")


def identity_columns(service: Service) -> list[str]:
    """Return a service's raw natural key columns: vendor, both timestamps and both locations."""
    fields = (
        "vendorid",
        "pickup_datetime",
        "dropoff_datetime",
        "pulocationid",
        "dolocationid",
    )
    return [service.column(field) for field in fields]


def trip_fingerprint(identity: Sequence[str], separator: str = "") -> Column:
    """Return the MD5 hex digest of the natural key; fare corrections do not change it.

    Existing fingerprints were generated without a separator, so location pairs (1, 23) and (12, 3)
    collide. Pass a separator for new tables that do not need backward compatibility.
    """
    vendor, pickup, dropoff, origin, destination = (
        _text(column) for column in identity
    )
    times_with_offset = [concat(time, lit("+00")) for time in (pickup, dropoff)]
    return _hex_md5([vendor, *times_with_offset, origin, destination], separator)


def priced_fingerprint(identity: Sequence[str], separator: str = "") -> Column:
    """Return the MD5 hex digest of the natural key, fare and distance; corrections change it."""
    # Adding zero normalizes -0.0 to 0.0 so it is not formatted with a minus sign.
    formatted_amounts = [
        expr(f"format_number({column} + 0D, '{_DECIMAL_FORMAT}')")
        for column in ("fare_amount", "trip_distance")
    ]
    return _hex_md5(
        [*(_text(column) for column in identity), *formatted_amounts], separator
    )


def _text(column: str) -> Column:
    return expr(f"CAST({column} AS STRING)")


def _hex_md5(parts: Sequence[Column], separator: str) -> Column:
    return md5(concat_ws(separator, *(coalesce(part, lit("")) for part in parts)))
