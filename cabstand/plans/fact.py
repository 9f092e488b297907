"""Trip fact table: one row per trip, deduplicated within and across services."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, when

from cabstand.functions.codes import store_and_fwd_description, trip_type_description
from cabstand.functions.keys import surrogate_key
from cabstand.functions.times import duration_minutes_sql, month_start
from cabstand.operators.dedupe import deduplicate_by_key, split_duplicate_candidates
from cabstand.plans.staging import exactly_typed_sql
from cabstand.services import GREEN, YELLOW
from cabstand.sinks.parquet import cluster_for_write

ROUTE_KEY = ("pickup_location_id", "dropoff_location_id")
TRIP_KEY = ("vendor_id", "pickup_datetime", "dropoff_datetime", *ROUTE_KEY)

# Deduplication keeps each trip's first record when sorted by these columns (ascending, nulls last).
DEDUP_ORDER = (
    "service_type",
    "total_amount",
    "fare_amount",
    "trip_distance",
    "passenger_count",
    "tip_amount",
    "rate_code_id",
    "payment_type_id",
    "extra",
    "mta_tax",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "trip_type",
    "store_and_fwd_flag",
)

_NON_NULL_ORDER_COLUMNS = DEDUP_ORDER[: DEDUP_ORDER.index("tip_amount")]

FACT_COLUMNS = (
    "trip_id",
    "vendor_id",
    "rate_code_id",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type_id",
    "pickup_datetime",
    "dropoff_datetime",
    "trip_distance",
    "passenger_count",
    "trip_duration",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "service_type",
    "trip_type",
    "trip_type_description",
    "store_and_fwd_flag",
    "store_and_fwd_description",
)

FACT_PARTITIONING = ("pickup_month",)
FACT_CLUSTERING = ("service_type", "payment_type_id")

# The trip key with its highest-cardinality column first, which makes sorting fastest.
TRIP_KEY_BY_CARDINALITY = (
    "pickup_datetime",
    "dropoff_datetime",
    *ROUTE_KEY,
    "vendor_id",
)


def distinct_trips(valid_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate trips and return the trip key, ``trip_duration`` and ``columns``.

    ``columns`` must come from :data:`DEDUP_ORDER`. A column's value in the retained record depends
    only on the sort columns before it, so later ones are neither read nor shuffled. Amounts keep
    the type they have in ``valid_df``.
    """
    order_by = DEDUP_ORDER[
        : max((DEDUP_ORDER.index(name) + 1 for name in columns), default=0)
    ]
    records = valid_df.withColumnRenamed("payment_type", "payment_type_id")
    if set(order_by) <= {"service_type", "total_amount"}:
        trips = _min_service_and_total(records)
    else:
        trips = deduplicate_by_key(
            records, TRIP_KEY_BY_CARDINALITY, order_by, _NON_NULL_ORDER_COLUMNS
        )
    return _select_trip_columns(trips, *columns)


def distinct_trips_prefiltered(records: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate like :func:`distinct_trips`, shuffling full rows only for duplicate candidates.

    The trade-off is that ``records`` is scanned more than once, so it should come directly from
    files.
    """
    renamed_df = records.withColumnRenamed("payment_type", "payment_type_id")
    unique_df, candidates = split_duplicate_candidates(renamed_df, TRIP_KEY)
    return _select_trip_columns(unique_df, *columns).unionByName(
        distinct_trips(candidates, *columns)
    )


def fact_trips(valid_df: DataFrame) -> DataFrame:
    """Build the full fact table from valid records or the staged union, in a single shuffle."""
    return select_fact_columns(distinct_trips(valid_df, *DEDUP_ORDER))


def build_clustered_fact(valid_df: DataFrame) -> DataFrame:
    """Build the full fact table from valid records, laid out by :func:`as_stored_fact`."""
    return as_stored_fact(distinct_trips(valid_df, *DEDUP_ORDER))


def as_stored_fact(trips: DataFrame) -> DataFrame:
    """Convert trips to fact rows with ``pickup_month``, partitioned and sorted for writing.

    The surrogate key, descriptions and decimal casts double the row size, so they are applied
    after the shuffle and sort.
    """
    clustered_df = cluster_for_write(
        with_pickup_month(trips), FACT_PARTITIONING, FACT_CLUSTERING
    )
    return select_fact_columns(clustered_df, *FACT_PARTITIONING)


def with_pickup_month(trips: DataFrame) -> DataFrame:
    """Add ``pickup_month``, the fact table's partition column."""
    return trips.withColumn("pickup_month", month_start())


def select_fact_columns(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Project trips onto the fact table schema, followed by ``extra_columns``."""
    derived_columns = {
        "trip_id": surrogate_key(TRIP_KEY),
        "trip_type_description": trip_type_description(),
        "store_and_fwd_description": store_and_fwd_description(),
    }
    return trips.withColumns(derived_columns).selectExpr(
        *map(exactly_typed_sql, FACT_COLUMNS), *extra_columns
    )


def _select_trip_columns(trips: DataFrame, *columns: str) -> DataFrame:
    return trips.selectExpr(
        *TRIP_KEY, f"{duration_minutes_sql()} AS trip_duration", *columns
    )


def _min_service_and_total(records: DataFrame) -> DataFrame:
    """Compute each retained record's service and total from three aggregates, avoiding a sort."""
    is_green = col("service_type") == GREEN.name
    min_green_total = F.min(when(is_green, col("total_amount")))
    return records.groupBy(*TRIP_KEY_BY_CARDINALITY).agg(
        when(bool_or(is_green), GREEN.name)
        .otherwise(YELLOW.name)
        .alias("service_type"),
        coalesce(min_green_total, F.min("total_amount")).alias("total_amount"),
    )
