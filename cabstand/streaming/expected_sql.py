"""Independent DuckDB reference queries over the dataset for each stream's expected final output."""

from cabstand.lake.expected_sql import WITH_LAKE
from cabstand.loading.expected_sql import (
    STAGED_MERGE_LOAD,
    TRIP_FINGERPRINT,
    WITH_PARSED_BY_NAME,
)
from cabstand.plans.expected_sql import MART_MONTH_REVENUE, WITH_TRIPS

STREAM_MERGE_LOAD = f"""{WITH_TRIPS}
    SELECT service_type, {TRIP_FINGERPRINT} AS unique_row_id, source_file, pickup_datetime,
           fare_amount, total_amount
    FROM records
    QUALIFY source_file = min(source_file) OVER (PARTITION BY service_type, unique_row_id)"""

STREAM_CSV_MERGE_LOAD = f"""
    WITH load_runs AS (
        SELECT file_name AS run_id, split_part(file_name, '_', 1) AS service_type,
               file_name[-14:-11]::INT AS file_year, file_name[-9:-8]::INT AS file_month
        FROM csv_files
    )
    SELECT * FROM ({STAGED_MERGE_LOAD})"""

STREAM_CLEAN_LAKE = f"""{WITH_LAKE}
    SELECT year, month, service_type, count(*) AS row_count,
           sum(trip_distance::DECIMAL(30, 2))::DOUBLE AS total_distance,
           sum(exact_total)::DOUBLE AS revenue
    FROM lake GROUP BY ALL"""

STREAM_MONTH_REVENUE = f"""
    SELECT year, month, service_type, total_trips, total_passengers, total_fare, total_revenue
    FROM ({MART_MONTH_REVENUE})"""

STREAM_ZONE_HOURLY_PICKUPS = f"""{WITH_TRIPS}
    SELECT pickup_location_id, date_trunc('hour', pickup_datetime) AS hour_start,
           count(*) AS pickups, sum(passenger_count)::BIGINT AS passengers,
           sum(total_amount)::DOUBLE AS revenue
    FROM valid GROUP BY ALL"""

STREAM_CSV_QUALITY = f"""{WITH_PARSED_BY_NAME}
    SELECT file_name, count(*) FILTER (good) AS good_lines, count(*) FILTER (NOT good) AS bad_lines,
           count(*) FILTER (good AND vendorid IS NULL) AS null_vendor,
           count(*) FILTER (good AND pickup_datetime IS NULL) AS null_pickup,
           count(*) FILTER (good AND fare_amount < 0) AS negative_fare,
           count(*) FILTER (good AND trip_distance <= 0) AS zero_or_negative_distance
    FROM (SELECT *, line_id NOT IN (SELECT line_id FROM bad) AS good FROM bound) GROUP BY ALL"""
