"""Independent DuckDB SQL that computes the lake queries' expected results from the dataset."""

from cabstand.loading.expected_sql import WITH_PARSED_BY_NAME, trip_tables_sql
from cabstand.plans.expected_sql import WITH_TRIPS, rounded_mean_sql

WITH_LAKE = f"""{WITH_TRIPS},
    lake AS (
        SELECT *, total_amount::DECIMAL(30, 2) AS exact_total FROM records
        WHERE file_period LIKE '2020-%' AND year = 2020 AND trip_distance > 0 AND fare_amount >= 0
          AND passenger_count > 0 AND dropoff_datetime >= pickup_datetime
    )"""

BUILD_CLEAN_LAKE = f"""{WITH_LAKE}
    SELECT vendor_id, pickup_datetime, dropoff_datetime,
           try_cast(rate_code_id AS INT) AS ratecode_id,
           try_cast(passenger_count AS INT) AS passenger_count, trip_distance,
           pickup_location_id AS pulocationid, dropoff_location_id AS dolocationid, fare_amount,
           total_amount, try_cast(payment_type AS INT) AS payment_type, service_type, year, month
    FROM lake"""

CSV_TO_CLEAN_LAKE = f"""{WITH_PARSED_BY_NAME}, {trip_tables_sql("converted")}
    SELECT * FROM ({BUILD_CLEAN_LAKE})"""

LAKE_SERVICE_REPORT = f"""{WITH_LAKE}
    SELECT service_type, count(*) AS total_trips, {rounded_mean_sql("trip_distance")} AS avg_distance,
           avg(seconds) / 60 AS avg_trip_minutes
    FROM lake GROUP BY ALL ORDER BY total_trips DESC"""

LAKE_REVENUE_BY_MONTH = f"""{WITH_LAKE}
    SELECT year, month, service_type, sum(exact_total)::DOUBLE AS revenue
    FROM lake GROUP BY ALL ORDER BY ALL"""
