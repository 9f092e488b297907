"""Independent DuckDB reference queries that define the expected output of each model query."""

# Base CTEs shared by the reference queries in all packages.
TRIP_TABLES = """
    records AS (
        SELECT * EXCLUDE (vendorid, ratecodeid, pulocationid, dolocationid)
                 REPLACE (passenger_count::BIGINT AS passenger_count,
                          payment_type::BIGINT AS payment_type, trip_type::BIGINT AS trip_type),
               vendorid AS vendor_id, ratecodeid::BIGINT AS rate_code_id,
               pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
               date_sub('minute', pickup_datetime, dropoff_datetime) AS trip_duration,
               date_sub('second', pickup_datetime, dropoff_datetime) AS seconds,
               year(pickup_datetime)::INT AS year, month(pickup_datetime)::INT AS month,
               right(source_file, 7) AS file_period
        FROM (
            SELECT * RENAME (tpep_pickup_datetime AS pickup_datetime,
                             tpep_dropoff_datetime AS dropoff_datetime), 'yellow' AS service_type
            FROM yellow_trips
            UNION ALL BY NAME
            SELECT * RENAME (lpep_pickup_datetime AS pickup_datetime,
                             lpep_dropoff_datetime AS dropoff_datetime), 'green' AS service_type
            FROM green_trips
        )
    ),
    valid AS (
        SELECT * REPLACE (
            trip_distance::DECIMAL(30, 2) AS trip_distance,
            fare_amount::DECIMAL(30, 2) AS fare_amount,
            extra::DECIMAL(30, 2) AS extra,
            mta_tax::DECIMAL(30, 2) AS mta_tax,
            tip_amount::DECIMAL(30, 2) AS tip_amount,
            tolls_amount::DECIMAL(30, 2) AS tolls_amount,
            improvement_surcharge::DECIMAL(30, 2) AS improvement_surcharge,
            total_amount::DECIMAL(30, 2) AS total_amount,
            if(service_type = 'yellow', 0, ehail_fee)::DECIMAL(30, 2) AS ehail_fee,
            if(service_type = 'yellow', 1, trip_type) AS trip_type
        ), payment_type AS payment_type_id
        FROM records
        WHERE trip_distance > 0 AND fare_amount >= 0 AND total_amount >= 0 AND passenger_count > 0
          AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
          AND trip_duration BETWEEN 1 AND 1440 AND year IN (2019, 2020)
    )"""

KEY = "vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id"


def fact_sql(condition: str = "TRUE") -> str:
    """Return SQL that deduplicates the valid records matching ``condition`` into fact rows."""
    return f"""
        SELECT * FROM valid WHERE {condition}
        QUALIFY row_number() OVER (
            PARTITION BY {KEY}
            ORDER BY service_type, total_amount, fare_amount, trip_distance, passenger_count,
                     tip_amount, rate_code_id, payment_type, extra, mta_tax, tolls_amount,
                     ehail_fee, improvement_surcharge, trip_type, store_and_fwd_flag
        ) = 1"""


def rounded_mean_sql(column: str) -> str:
    """Return SQL for the mean of a non-negative, two-decimal column, rounded half up.

    Uses integer arithmetic because DuckDB's built-in average is inexact.
    """
    total_cents = f"sum(({column}::DECIMAL(30, 2) * 100)::HUGEINT)"
    return f"((2 * {total_cents} + count({column})) // (2 * count({column})) / 100)"


WITH_TRIPS = f"WITH {TRIP_TABLES}, fact AS ({fact_sql()})"

VENDOR_NAME = """
    CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
                   WHEN 4 THEN 'Unknown/Other' END AS vendor_name"""

_TRIP_TYPE_DESCRIPTION = """
    CASE trip_type WHEN 1 THEN 'Street-hail' WHEN 2 THEN 'Dispatch'
                   ELSE 'Unknown' END AS trip_type_description"""

_FLAG_DESCRIPTION = """
    CASE upper(store_and_fwd_flag) WHEN 'Y' THEN 'Store and forward trip'
         WHEN 'N' THEN 'Direct trip' ELSE 'Unknown' END AS store_and_fwd_description"""

TRIPS_UNION = f"""{WITH_TRIPS}
    SELECT vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
           dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type,
           fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
           improvement_surcharge, total_amount, payment_type, service_type
    FROM valid"""

STG_YELLOW_TRIPS = f"""
    SELECT * EXCLUDE (trip_type, ehail_fee, service_type)
    FROM ({TRIPS_UNION}) WHERE service_type = 'yellow'"""

STG_GREEN_TRIPS = f"""
    SELECT * EXCLUDE (service_type) FROM ({TRIPS_UNION}) WHERE service_type = 'green'"""

FACT_TRIPS = f"""{WITH_TRIPS}
    SELECT md5(concat(vendor_id, '|', pickup_datetime, '|', dropoff_datetime, '|',
                      pickup_location_id, '|', dropoff_location_id)) AS trip_id,
           vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, payment_type_id,
           pickup_datetime, dropoff_datetime, trip_distance, passenger_count, trip_duration,
           fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
           improvement_surcharge, total_amount, service_type, trip_type, {_TRIP_TYPE_DESCRIPTION},
           store_and_fwd_flag, {_FLAG_DESCRIPTION}
    FROM fact"""

DIM_VENDOR = f"{WITH_TRIPS} SELECT DISTINCT vendor_id, {VENDOR_NAME} FROM valid"

DIM_ZONES = (
    "SELECT locationid AS location_id, borough, zone, service_zone FROM zone_lookup"
)

MART_MONTH_REVENUE = f"""{WITH_TRIPS}
    SELECT year, month, service_type,
           count(*) AS total_trips,
           sum(passenger_count)::BIGINT AS total_passengers,
           {rounded_mean_sql("trip_distance")} AS avg_distance_miles,
           sum(trip_distance)::DOUBLE AS total_distance_miles,
           {rounded_mean_sql("trip_duration")} AS avg_duration_minutes,
           sum(fare_amount)::DOUBLE AS total_fare,
           sum(tip_amount)::DOUBLE AS total_tips,
           sum(total_amount)::DOUBLE AS total_revenue,
           {rounded_mean_sql("fare_amount")} AS avg_fare,
           {rounded_mean_sql("total_amount")} AS avg_total
    FROM fact GROUP BY ALL"""

MART_ZONES_STATS = f"""{WITH_TRIPS}
    SELECT service_type, pickup_location_id, borough AS pickup_borough, zone AS pickup_zone,
           service_zone AS pickup_service_zone,
           count(*) AS total_pickups,
           {rounded_mean_sql("trip_distance")} AS avg_distance_miles,
           {rounded_mean_sql("trip_duration")} AS avg_duration_minutes,
           {rounded_mean_sql("fare_amount")} AS avg_fare,
           sum(total_amount)::DOUBLE AS total_revenue
    FROM fact LEFT JOIN zone_lookup ON locationid = pickup_location_id GROUP BY ALL"""

LAST_LOADED_TRIP = f"""{WITH_TRIPS}
    SELECT service_type, max(pickup_datetime) AS last_trip_date, count(*) AS total_trips
    FROM fact GROUP BY ALL"""

TRIPS_PER_MONTH = f"""{WITH_TRIPS}
    SELECT year, month, service_type, count(*) AS trips FROM fact GROUP BY ALL ORDER BY ALL"""

SQL_CODE_DESCRIPTIONS = f"""{WITH_TRIPS}
    SELECT service_type, {VENDOR_NAME}, {_TRIP_TYPE_DESCRIPTION}, {_FLAG_DESCRIPTION},
           count(*) AS trips
    FROM valid GROUP BY ALL"""
