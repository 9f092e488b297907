"""Staging layer: validate raw trip records, rename columns and cast amounts to decimals.

Rules and column expressions are SQL strings, so the DataFrames here and the catalog views share
one definition.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cabstand.functions.amounts import EXACT_DECIMAL_TYPE
from cabstand.functions.times import duration_minutes_sql, within_years_sql
from cabstand.services import YELLOW, Service
from cabstand.sources.trips import canonical_columns_sql, to_canonical_schema

MAX_TRIP_MINUTES = 24 * 60

STAGED_COLUMNS = (
    "vendor_id",
    "rate_code_id",
    "pickup_location_id",
    "dropoff_location_id",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
)

_AMOUNT_COLUMNS = (
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
)

# Yellow records lack these columns: yellow cabs are street-hail only and have no e-hail fee.
_YELLOW_CONSTANTS = {"trip_type": 1, "ehail_fee": 0}


@dataclass(frozen=True)
class Years:
    """Inclusive range of pickup years covered by the model."""

    start: int = 2019
    end: int = 2020

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the end year {self.end} lies before the start year {self.start}"
            )

    def __iter__(self) -> Iterator[int]:
        return iter(range(self.start, self.end + 1))

    @property
    def days(self) -> tuple[date, date]:
        """The first and last dates of the range."""
        return date(self.start, 1, 1), date(self.end, 12, 31)


DEFAULT_YEARS = Years()


def staging_rules(years: Years = DEFAULT_YEARS) -> dict[str, str]:
    """Return SQL validation predicates keyed by rule name. A null fails any rule that uses it."""
    return {
        "distance": "trip_distance > 0",
        "fare": "fare_amount >= 0",
        "total": "total_amount >= 0",
        "passengers": "passenger_count > 0",
        "pickup_location": "pickup_location_id IS NOT NULL",
        "dropoff_location": "dropoff_location_id IS NOT NULL",
        "duration": f"{duration_minutes_sql()} BETWEEN 1 AND {MAX_TRIP_MINUTES}",
        "year": within_years_sql("pickup_datetime", years.start, years.end),
    }


def is_valid_sql(years: Years = DEFAULT_YEARS) -> str:
    """Return a SQL predicate combining all staging rules. Null inputs can make the result null."""
    return " AND ".join(f"({rule})" for rule in staging_rules(years).values())


def exactly_typed_sql(column: str) -> str:
    """Return a select expression casting an amount to decimal; other columns pass through."""
    return (
        f"CAST({column} AS {EXACT_DECIMAL_TYPE}) AS {column}"
        if column in _AMOUNT_COLUMNS
        else column
    )


def lightly_typed_sql(column: str) -> str:
    """Return the inverse of :func:`exactly_typed_sql`, casting a stored amount back to double."""
    return f"double({column}) AS {column}" if column in _AMOUNT_COLUMNS else column


def valid_records(records: DataFrame, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Return the canonical-schema records that pass the staging rules, including duplicates.

    Amounts remain doubles. They compare the same way as the equivalent decimals at a third of the
    shuffle size, so downstream steps cast them only when writing.
    """
    yellow_defaults = {
        name: expr(f"IF(service_type = '{YELLOW.name}', {value}, {name})")
        for name, value in _YELLOW_CONSTANTS.items()
    }
    return records.filter(is_valid_sql(years)).withColumns(yellow_defaults)


def stage(
    raw_df: DataFrame, service: Service, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Build a service's staging model from any DataFrame with that service's raw columns."""
    valid_df = to_canonical_schema(raw_df, service).filter(is_valid_sql(years))
    return valid_df.selectExpr(*map(exactly_typed_sql, _service_columns(service)))


def trips_union(records: DataFrame, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Return the staged trips of both services in a common schema, with ``service_type``."""
    valid_df = valid_records(records, years)
    return valid_df.selectExpr(*map(exactly_typed_sql, STAGED_COLUMNS), "service_type")


def rejected_records(records: DataFrame, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Return the records rejected by staging, with all failed rule names in ``reasons``."""
    failed_rules_sql = ", ".join(
        f"IF({rule}, NULL, '{name}')" for name, rule in staging_rules(years).items()
    )
    rejected_df = records.filter(f"({is_valid_sql(years)}) IS NOT TRUE").drop(
        "has_passengers"
    )
    return rejected_df.withColumn(
        "reasons", expr(f"concat_ws(',', {failed_rules_sql})")
    )


def stage_sql(raw_table: str, service: Service, years: Years = DEFAULT_YEARS) -> str:
    """Return the SQL equivalent of :func:`stage` over ``raw_table``, for use in a view."""
    canonical_columns = ", ".join(canonical_columns_sql(service, service.schema.names))
    columns = ", ".join(map(exactly_typed_sql, _service_columns(service)))
    return f"SELECT {columns} FROM (SELECT {canonical_columns} FROM {raw_table}) WHERE {is_valid_sql(years)}"


def trips_union_sql(staged_views: dict[Service, str]) -> str:
    """Return the SQL equivalent of :func:`trips_union` over the services' staging views."""
    selects = []
    for service, view in staged_views.items():
        columns = ", ".join(
            (
                name
                if name in _service_columns(service)
                else f"{_YELLOW_CONSTANTS[name]} AS {name}"
            )
            for name in STAGED_COLUMNS
        )
        selects.append(
            f"SELECT {columns}, '{service.name}' AS service_type FROM {view}"
        )
    return " UNION ALL ".join(selects)


def _service_columns(service: Service) -> list[str]:
    missing_columns = _YELLOW_CONSTANTS if service == YELLOW else ()
    return [name for name in STAGED_COLUMNS if name not in missing_columns]
