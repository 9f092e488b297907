"""The two taxi services and the schemas of their monthly files."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Data type and description of every trip record field. In the source files, the two timestamp
# columns have a service-specific prefix.
FIELDS: dict[str, tuple[DataType, str]] = {
    "vendorid": (LongType(), "Provider of the meter"),
    "pickup_datetime": (
        TimestampNTZType(),
        "Wall-clock time at which the meter went on",
    ),
    "dropoff_datetime": (
        TimestampNTZType(),
        "Wall-clock time at which the meter went off",
    ),
    "passenger_count": (LongType(), "Passengers, as entered in the vehicle"),
    "trip_distance": (DoubleType(), "Metered distance in miles"),
    "ratecodeid": (LongType(), "Tariff that applied"),
    "store_and_fwd_flag": (
        StringType(),
        "Y if the vehicle held the record before sending it",
    ),
    "pulocationid": (LongType(), "Zone in which the trip began"),
    "dolocationid": (LongType(), "Zone in which the trip ended"),
    "payment_type": (LongType(), "Means of payment"),
    "trip_type": (LongType(), "1 if hailed in the street, 2 if dispatched"),
    "fare_amount": (DoubleType(), "Metered fare in dollars"),
    "extra": (DoubleType(), "Surcharges for the time of day"),
    "mta_tax": (DoubleType(), "Transit tax"),
    "tip_amount": (DoubleType(), "Tip, recorded for card payments only"),
    "tolls_amount": (DoubleType(), "Tolls paid on the way"),
    "ehail_fee": (DoubleType(), "Fee for hailing by app"),
    "improvement_surcharge": (DoubleType(), "Flat surcharge per trip"),
    "total_amount": (DoubleType(), "All that was charged, without cash tips"),
    "congestion_surcharge": (DoubleType(), "Surcharge for the congestion zone"),
}

TIMES = ("pickup_datetime", "dropoff_datetime")


@dataclass(frozen=True)
class Service:
    """A taxi service.

    ``fields`` is the standard column order of its CSV files. Its Parquet files store the integer
    fields in ``parquet_doubles`` as doubles and add the amount columns in ``parquet_extras``.
    """

    name: str
    time_prefix: str
    fields: tuple[str, ...]
    parquet_doubles: tuple[str, ...]
    parquet_extras: tuple[str, ...] = ()

    def column(self, field: str) -> str:
        """Return the column name for ``field`` in this service's files and raw tables."""
        return f"{self.time_prefix}_{field}" if field in TIMES else field

    @property
    def schema(self) -> StructType:
        """The CSV schema, with field descriptions as column comments."""
        return StructType(
            [
                StructField(
                    self.column(name),
                    FIELDS[name][0],
                    True,
                    {"comment": FIELDS[name][1]},
                )
                for name in self.fields
            ]
        )

    @property
    def parquet_schema(self) -> StructType:
        """The raw Parquet schema, with the monthly source file name as the first column."""
        schema = StructType().add("source_file", StringType())
        for name in self.fields + self.parquet_extras:
            is_double = name in self.parquet_doubles + self.parquet_extras
            schema.add(
                self.column(name), DoubleType() if is_double else FIELDS[name][0]
            )
        return schema


YELLOW = Service(
    name="yellow",
    time_prefix="tpep",
    fields=(
        "vendorid",
        "pickup_datetime",
        "dropoff_datetime",
        "passenger_count",
        "trip_distance",
        "ratecodeid",
        "store_and_fwd_flag",
        "pulocationid",
        "dolocationid",
        "payment_type",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "total_amount",
        "congestion_surcharge",
    ),
    parquet_doubles=("passenger_count", "ratecodeid"),
    parquet_extras=("airport_fee",),
)

GREEN = Service(
    name="green",
    time_prefix="lpep",
    fields=(
        "vendorid",
        "pickup_datetime",
        "dropoff_datetime",
        "store_and_fwd_flag",
        "ratecodeid",
        "pulocationid",
        "dolocationid",
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "ehail_fee",
        "improvement_surcharge",
        "total_amount",
        "payment_type",
        "trip_type",
        "congestion_surcharge",
    ),
    parquet_doubles=("passenger_count", "ratecodeid", "payment_type", "trip_type"),
)

SERVICES = (YELLOW, GREEN)
SERVICE_NAMES = tuple(service.name for service in SERVICES)


def service_named(name: str) -> Service:
    """Look up a service by name, raising ``ValueError`` if it is unknown."""
    if name not in SERVICE_NAMES:
        raise ValueError(
            f"unknown service {name!r}; expected one of {', '.join(SERVICE_NAMES)}"
        )
    return SERVICES[SERVICE_NAMES.index(name)]
