"""SQL interface that lets analysts query models by name."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cabstand.functions.codes import register_decoders
from cabstand.plans import dimensions, marts
from cabstand.plans.fact import fact_trips
from cabstand.plans.staging import (
    DEFAULT_YEARS,
    Years,
    stage,
    trips_union,
    valid_records,
)
from cabstand.services import Service
from cabstand.sources.trips import unite


def build_trip_models(
    raw_by_service: Mapping[Service, DataFrame], years: Years = DEFAULT_YEARS
) -> dict[str, DataFrame]:
    """Build the models that depend only on raw trips, as lazy DataFrames keyed by name."""
    records = unite(raw_by_service)
    valid_df = valid_records(records, years)
    fact = fact_trips(valid_df)
    return {
        **{
            f"stg_{service.name}_trips": stage(raw_by_service[service], service, years)
            for service in raw_by_service
        },
        "trips_union": trips_union(records, years),
        "fact_trips": fact,
        "dim_vendor": dimensions.dim_vendor(valid_df),
        "dim_rate_code": dimensions.dim_rate_code(records.sparkSession),
        "mart_month_revenue": marts.build_monthly_revenue(fact),
    }


def build_lookup_models(
    fact: DataFrame, zone_lookup: DataFrame, payment_lookup: DataFrame
) -> dict[str, DataFrame]:
    """Build the models that depend on lookup tables, keyed by name."""
    zones = dimensions.dim_zones(zone_lookup)
    return {
        "dim_zones": zones,
        "dim_payment_type": dimensions.dim_payment_type(payment_lookup),
        "mart_zones_stats": marts.build_zone_stats(fact, zones),
    }


def run_sql(
    spark: SparkSession,
    statement: str,
    views: Mapping[str, DataFrame],
    /,
    **parameters: object,
) -> DataFrame:
    """Register the three decoder functions and the temporary views, then run a SQL statement.

    Parameters use ``:name`` markers and are bound as values, never interpolated into the SQL.
    """
    register_decoders(spark)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=parameters)
