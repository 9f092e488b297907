"""Model queries over a dataset folder. Table models are materialized in scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.plans import dimensions, fact, marts, sql, staging
from cabstand.plans.inputs import read_trips, read_valid_records, read_zones
from cabstand.plans.staging import DEFAULT_YEARS, Years
from cabstand.scratch import create_scratch_folder
from cabstand.services import GREEN, SERVICES, YELLOW
from cabstand.sinks.parquet import cluster_for_write, write_scratch_table
from cabstand.sources.lookups import export_lookup, read_lookup
from cabstand.sources.trips import read_raw, read_records

_TRIPS_BY_LABELS_SQL = """
    SELECT service_type, vendor_name, trip_type_description, store_and_fwd_description,
           sum(trips) AS trips
    FROM (
        SELECT service_type, trips,
               vendor_name(vendor_id) AS vendor_name,
               trip_type_description(trip_type) AS trip_type_description,
               store_and_fwd_description(store_and_fwd_flag) AS store_and_fwd_description
        FROM (
            SELECT service_type, vendor_id, trip_type, store_and_fwd_flag, count(*) AS trips
            FROM trips_union
            WHERE year(pickup_datetime) BETWEEN :start_year AND :end_year
            GROUP BY ALL
        )
    )
    GROUP BY ALL
"""


def stg_yellow_trips(
    spark: SparkSession, folder: str, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Return valid yellow taxi records with canonical column names and decimal amounts."""
    return staging.stage(read_raw(spark, folder, YELLOW), YELLOW, years)


def stg_green_trips(
    spark: SparkSession, folder: str, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Return valid green taxi records with canonical column names and decimal amounts."""
    return staging.stage(read_raw(spark, folder, GREEN), GREEN, years)


def trips_union(
    spark: SparkSession, folder: str, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Return the staged trips of both services in a common schema."""
    return staging.trips_union(read_records(spark, folder), years)


def fact_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the trip fact table.

    The table is partitioned by pickup month and clustered by service and payment type.
    """
    clustered_df = fact.build_clustered_fact(read_valid_records(spark, folder))
    stored_df = write_scratch_table(clustered_df, "fact_trips", fact.FACT_PARTITIONING)
    return stored_df.select(*fact.FACT_COLUMNS)


def dim_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the vendor dimension for vendors with at least one valid trip."""
    return write_scratch_table(
        dimensions.dim_vendor(read_valid_records(spark, folder)), "dim_vendor"
    )


def dim_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the zone dimension from a CSV export of the lookup table."""
    seed_folder = create_scratch_folder(spark, "seeds")
    export_lookup(read_lookup(spark, folder, "zone_lookup"), seed_folder, "zone_lookup")
    return write_scratch_table(read_zones(spark, seed_folder), "dim_zones")


def mart_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the metrics by month and service, the dashboard's main table."""
    mart = marts.build_monthly_revenue(
        read_trips(spark, folder, *marts.MONTH_MART_INPUTS)
    )
    clustered_df = cluster_for_write(mart, cluster_by=marts.MONTH_MART_CLUSTERING)
    return write_scratch_table(clustered_df, "mart_month_revenue")


def mart_zones_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the metrics by service and pickup zone."""
    trips = read_trips(spark, folder, *marts.ZONE_MART_INPUTS)
    mart = marts.build_zone_stats(trips, read_zones(spark, folder))
    clustered_df = cluster_for_write(mart, cluster_by=marts.ZONE_MART_CLUSTERING)
    return write_scratch_table(clustered_df, "mart_zones_stats")


def last_loaded_trip(spark: SparkSession, folder: str) -> DataFrame:
    """How fresh each service's data is."""
    return marts.data_freshness(read_trips(spark, folder, "service_type"))


def trips_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count fact rows by month and service."""
    return marts.trips_per_month(read_trips(spark, folder, "service_type"))


def sql_code_descriptions(
    spark: SparkSession, folder: str, years: Years = DEFAULT_YEARS
) -> DataFrame:
    """Count valid records by service and decoded labels, using the analyst SQL interface."""
    raw_by_service = {service: read_raw(spark, folder, service) for service in SERVICES}
    models = sql.build_trip_models(raw_by_service, years)
    return sql.run_sql(
        spark, _TRIPS_BY_LABELS_SQL, models, start_year=years.start, end_year=years.end
    )
