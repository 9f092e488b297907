"""SQL reports that query the clean lake through the ``trips_data`` temp view."""

from pyspark.sql import DataFrame

from cabstand.functions.amounts import rounded_mean_sql, rounded_sum_sql
from cabstand.functions.times import duration_seconds_sql

_BY_SERVICE = f"""
    SELECT service_type,
           count(*) AS total_trips,
           {rounded_mean_sql("trip_distance")} AS avg_distance,
           avg({duration_seconds_sql()}) / 60 AS avg_trip_minutes
    FROM trips_data
    GROUP BY service_type
    ORDER BY total_trips DESC
"""

_BY_MONTH = f"""
    SELECT year, month, service_type,
           {rounded_sum_sql("total_amount")} AS revenue
    FROM trips_data
    GROUP BY ALL
    ORDER BY ALL
"""


def run_lake_query(lake_df: DataFrame, statement: str) -> DataFrame:
    """Register the lake as the ``trips_data`` temp view and run a SQL statement."""
    lake_df.createOrReplaceTempView("trips_data")
    return lake_df.sparkSession.sql(statement)


def service_report(lake_df: DataFrame) -> DataFrame:
    """Return trip count, mean distance and mean minutes per service in one scan, busiest first."""
    return run_lake_query(lake_df, _BY_SERVICE)


def revenue_by_month(lake_df: DataFrame) -> DataFrame:
    """Return revenue grouped and sorted by month and service, including negative amounts."""
    return run_lake_query(lake_df, _BY_MONTH)
