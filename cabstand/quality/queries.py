"""Data quality checks, profiles and audits that run on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cabstand.functions.codes import FLAGS, RATE_CODES, TRIP_TYPES, VENDORS
from cabstand.functions.times import duration_minutes
from cabstand.lake.clean import LAKE_YEAR, clean_trips
from cabstand.operators.joins import union_all
from cabstand.plans.dimensions import dim_rate_code
from cabstand.plans.fact import TRIP_KEY
from cabstand.plans.inputs import (
    read_payment_types,
    read_trips,
    read_valid_records,
    read_zones,
)
from cabstand.plans.staging import rejected_records
from cabstand.quality import checks, completeness, duplicates, profiles, revenue
from cabstand.services import SERVICES, Service
from cabstand.sinks.parquet import write_scratch_table
from cabstand.sources.trips import read_with_stored_schema, read_raw, read_records

_RECORD_COLUMNS = ("service_type", "source_file", *TRIP_KEY)
_AMOUNT_COLUMNS = ("trip_distance", "fare_amount", "total_amount")


def raw_year_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw records per service and pickup year."""
    return profiles.year_distribution(read_records(spark, folder))


def raw_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in critical columns and invalid values in each service's raw records."""
    return profiles.quality_profile(read_records(spark, folder))


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data type, null count, distinct count and min/max of every raw column.

    Tables are profiled with their stored schema. Monthly files are profiled as a single table
    with the read schema.
    """

    def profile_service(service: Service) -> DataFrame:
        stored_table = read_with_stored_schema(spark, folder, service).get(
            f"{service.name}_trips"
        )
        profile = profiles.column_profile(
            stored_table or read_raw(spark, folder, service)
        )
        return profile.select(lit(service.name).alias("service_type"), "*")

    return union_all(map(profile_service, SERVICES))


def raw_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the size and stored schema of each service's raw table, or of each monthly file."""
    tables = [
        item
        for s in SERVICES
        for item in read_with_stored_schema(spark, folder, s).items()
    ]
    if not tables:
        raise FileNotFoundError(f"{folder} holds no trips")
    return union_all(profiles.schema_report(table, name) for name, table in tables)


def check_unique_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return trips that have more than one valid record."""
    return duplicates.find_duplicate_trips(read_valid_records(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per null vendor, rate code or payment type in the fact table."""
    trips = read_trips(spark, folder, "service_type", "rate_code_id", "payment_type_id")
    violations = checks.find_null_values(
        trips, ["vendor_id", "rate_code_id", "payment_type_id"]
    )
    return violations.select(*TRIP_KEY, "column_name", "service_type")


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Report unknown codes and flags in the raw records, using the raw column names."""
    raw_names = {"vendor_id": "vendorid", "rate_code_id": "ratecodeid"}
    accepted_values = {
        "vendorid": VENDORS,
        "ratecodeid": RATE_CODES,
        "trip_type": TRIP_TYPES,
        "store_and_fwd_flag": FLAGS,
    }
    records = read_records(spark, folder).withColumnsRenamed(raw_names)
    return checks.find_unaccepted_values(records, accepted_values, by=["service_type"])


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Return foreign keys in the fact table that have no matching dimension row.

    Vendor IDs cannot be orphaned, because the vendor dimension is derived from the trips.
    """
    zones = read_zones(spark, folder)
    dimensions = {
        "pickup_location_id": zones,
        "dropoff_location_id": zones,
        "payment_type_id": read_payment_types(spark, folder),
        "rate_code_id": dim_rate_code(spark),
    }
    trips = read_trips(spark, folder, "rate_code_id", "payment_type_id")
    return checks.find_orphaned_keys(trips, dimensions).withColumnRenamed(
        "row_count", "trips"
    )


def check_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw records with an invalid measure, before staging filters them out."""
    invalid_records = checks.find_invalid_measures(read_records(spark, folder))
    return invalid_records.select(*_RECORD_COLUMNS, *_AMOUNT_COLUMNS, "passenger_count")


def check_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw records with an invalid duration per service."""
    records = read_records(spark, folder).withColumn(
        "trip_duration", duration_minutes()
    )
    return checks.count_invalid_durations(records)


def check_totals_add_up(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile total amounts with the sum of their charges, per service and vendor."""
    return revenue.reconcile_totals_with_charges(read_records(spark, folder))


def staging_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full records rejected by staging, and list them with their rejection reasons."""
    rejects = write_scratch_table(
        rejected_records(read_records(spark, folder)), "staging_rejects"
    )
    return rejects.select(
        *_RECORD_COLUMNS, "passenger_count", *_AMOUNT_COLUMNS, "reasons"
    )


def fingerprint_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct trips that the insert-only merge would treat as duplicates."""
    return duplicates.find_fingerprint_collisions(read_records(spark, folder))


def merge_key_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the rows and revenue stored with each of the two fingerprints as the merge key."""
    return duplicates.compare_merge_keys(read_records(spark, folder))


def near_duplicate_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return groups of fact trips whose keys differ only by a few seconds in their timestamps."""
    return duplicates.near_duplicates(read_trips(spark, folder))


def late_rows_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Count each file's records by the lag between pickup month and file month."""
    return completeness.late_rows_by_file(read_records(spark, folder))


def load_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date ranges in which a service has no records."""
    return completeness.load_gaps(read_records(spark, folder))


def raw_to_fact_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Break down raw record counts into rejected, duplicate and fact rows."""
    return completeness.raw_to_fact_funnel(read_records(spark, folder))


def reversal_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Report refunded charges, which the marts still count as revenue."""
    return revenue.match_reversals(read_records(spark, folder))


def lake_mart_reconciliation(
    spark: SparkSession, folder: str, year: int = LAKE_YEAR
) -> DataFrame:
    """Report discrepancies between the lake and the marts, which use different cleaning rules."""
    lake = clean_trips(read_records(spark, folder), year)
    fact = read_trips(spark, folder, "service_type", "total_amount")
    return revenue.reconcile_lake_with_fact(lake, fact, year)
