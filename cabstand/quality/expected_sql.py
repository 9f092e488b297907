"""Independent DuckDB SQL that computes the expected results of the data quality queries."""

from cabstand.lake.expected_sql import WITH_LAKE
from cabstand.loading.expected_sql import PRICED_FINGERPRINT, TRIP_FINGERPRINT
from cabstand.plans.expected_sql import KEY, TRIP_TABLES, WITH_TRIPS

RAW_YEAR_DISTRIBUTION = f"""{WITH_TRIPS}
    SELECT service_type, year, count(*) AS trips
    FROM records GROUP BY ALL ORDER BY service_type, year NULLS FIRST"""

RAW_QUALITY_PROFILE = f"""{WITH_TRIPS}
    SELECT service_type,
           count(source_file) - count(vendor_id) AS null_vendor,
           count(source_file) - count(pickup_datetime) AS null_pickup,
           count(source_file) - count(pickup_location_id) AS null_pickup_location,
           count(source_file) - count(total_amount) AS null_total_amount,
           count(*) FILTER (fare_amount < 0) AS negative_fare,
           count(*) FILTER (total_amount < 0) AS negative_total,
           count(*) FILTER (trip_distance <= 0) AS zero_or_negative_distance,
           count(*) FILTER (passenger_count <= 0) AS zero_passengers
    FROM (VALUES ('yellow'), ('green')) AS services(service_type)
    LEFT JOIN records USING (service_type) GROUP BY ALL"""

RAW_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{service}' AS service_type, column_name,
           replace(lower(column_type), 'varchar', 'string') AS data_type,
           count(name) AS row_count, count(name) - count(cell) AS null_count,
           count(DISTINCT if(column_type = 'DOUBLE' AND cell = '-0.0', '0.0', cell))
               AS distinct_count,
           min(try_cast(cell AS DOUBLE)) FILTER (column_type IN ('BIGINT', 'DOUBLE')) AS min_number,
           max(try_cast(cell AS DOUBLE)) FILTER (column_type IN ('BIGINT', 'DOUBLE')) AS max_number,
           min(try_cast(cell AS TIMESTAMP)) FILTER (column_type = 'TIMESTAMP') AS min_time,
           max(try_cast(cell AS TIMESTAMP)) FILTER (column_type = 'TIMESTAMP') AS max_time
    FROM (DESCRIBE {service}_trips) LEFT JOIN (
        FROM (SELECT COLUMNS(*)::VARCHAR FROM {service}_trips)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    ) ON name = column_name
    GROUP BY column_name, column_type""" for service in ("yellow", "green"))

CHECK_UNIQUE_TRIPS = f"""{WITH_TRIPS}
    SELECT {KEY}, count(*) AS copies, count(DISTINCT service_type) AS services,
           count(DISTINCT source_file) AS files, min(total_amount)::DOUBLE AS min_total,
           max(total_amount)::DOUBLE AS max_total
    FROM valid GROUP BY ALL HAVING copies > 1"""

CHECK_NOT_NULL = WITH_TRIPS + " UNION ALL ".join(
    f" SELECT {KEY}, '{name}' AS column_name, service_type FROM fact WHERE {name} IS NULL"
    for name in ("vendor_id", "rate_code_id", "payment_type_id")
)

CHECK_ACCEPTED_VALUES = f"""{WITH_TRIPS},
    bad(service_type, column_name, bad_value) AS (
        SELECT service_type, 'vendorid', vendor_id::VARCHAR
        FROM records WHERE vendor_id NOT IN (1, 2, 4)
        UNION ALL SELECT service_type, 'ratecodeid', rate_code_id::VARCHAR
        FROM records WHERE rate_code_id NOT IN (1, 2, 3, 4, 5, 6, 99)
        UNION ALL SELECT service_type, 'trip_type', trip_type::VARCHAR
        FROM records WHERE trip_type NOT IN (1, 2)
        UNION ALL SELECT service_type, 'store_and_fwd_flag', store_and_fwd_flag
        FROM records WHERE store_and_fwd_flag NOT IN ('Y', 'N')
    )
    SELECT *, count(*) AS row_count FROM bad GROUP BY ALL"""

CHECK_RELATIONSHIPS = f"""{WITH_TRIPS},
    orphans(column_name, missing_id) AS (
        SELECT 'pickup_location_id', pickup_location_id
        FROM fact ANTI JOIN zone_lookup ON locationid = pickup_location_id
        UNION ALL SELECT 'dropoff_location_id', dropoff_location_id
        FROM fact ANTI JOIN zone_lookup ON locationid = dropoff_location_id
        UNION ALL SELECT 'payment_type_id', payment_type
        FROM fact ANTI JOIN payment_lookup USING (payment_type)
        UNION ALL SELECT 'rate_code_id', rate_code_id
        FROM fact WHERE rate_code_id NOT IN (1, 2, 3, 4, 5, 6, 99)
    )
    SELECT *, count(*) AS trips FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL"""

CHECK_MEASURES = f"""{WITH_TRIPS}
    SELECT service_type, source_file, {KEY}, trip_distance, fare_amount, total_amount,
           passenger_count
    FROM records
    WHERE trip_distance <= 0 OR fare_amount < 0 OR total_amount < 0 OR passenger_count < 0"""

CHECK_DURATION = f"""{WITH_TRIPS}
    SELECT service_type, count(*) AS trips_with_invalid_duration
    FROM records WHERE trip_duration <= 0 OR trip_duration > 1440 GROUP BY ALL"""

CHECK_TOTALS_ADD_UP = f"""{WITH_TRIPS},
    gaps AS (
        SELECT service_type, vendor_id, total_amount::DECIMAL(30, 2) - list_sum([
                   0, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
                   congestion_surcharge, airport_fee, ehail_fee]::DECIMAL(30, 2)[]) AS gap
        FROM records WHERE total_amount IS NOT NULL
    )
    SELECT service_type, vendor_id, count(*) AS row_count,
           count(*) FILTER (gap <> 0) AS mismatched_rows, sum(gap)::DOUBLE AS net_gap
    FROM gaps GROUP BY ALL"""

STAGING_REJECTS = f"""{WITH_TRIPS}
    SELECT service_type, source_file, {KEY}, passenger_count, trip_distance, fare_amount,
           total_amount,
           concat_ws(',', if(trip_distance > 0, NULL, 'distance'),
                     if(fare_amount >= 0, NULL, 'fare'), if(total_amount >= 0, NULL, 'total'),
                     if(passenger_count > 0, NULL, 'passengers'),
                     if(pickup_location_id IS NULL, 'pickup_location', NULL),
                     if(dropoff_location_id IS NULL, 'dropoff_location', NULL),
                     if(trip_duration BETWEEN 1 AND 1440, NULL, 'duration'),
                     if(year IN (2019, 2020), NULL, 'year')) AS reasons
    FROM records WHERE reasons <> ''"""

FINGERPRINT_COLLISIONS = f"""{WITH_TRIPS},
    tagged AS (SELECT *, {TRIP_FINGERPRINT} AS unique_row_id FROM records),
    colliding AS (
        SELECT service_type, unique_row_id FROM tagged
        GROUP BY ALL HAVING count(DISTINCT ({KEY})) > 1
    )
    SELECT service_type, {KEY}, unique_row_id, count(*) AS row_count,
           min(source_file) AS first_file
    FROM tagged JOIN colliding USING (service_type, unique_row_id) GROUP BY ALL"""

MERGE_KEY_COMPARISON = f"""{WITH_TRIPS},
    keyed AS (
        SELECT *, 'trip' AS fingerprint, {TRIP_FINGERPRINT} AS id FROM records
        UNION ALL SELECT *, 'priced', {PRICED_FINGERPRINT} FROM records
    )
    SELECT service_type, fingerprint, count(*) FILTER (place = 1) AS stored_rows,
           count(*) FILTER (place > 1) AS skipped_rows,
           (sum(total_amount::DECIMAL(30, 2)) FILTER (place = 1))::DOUBLE AS stored_revenue
    FROM (SELECT *, rank() OVER (PARTITION BY service_type, fingerprint, id ORDER BY source_file)
                    AS place FROM keyed)
    GROUP BY ALL"""

NEAR_DUPLICATE_TRIPS = f"""WITH RECURSIVE {TRIP_TABLES},
    trips AS MATERIALIZED (
        SELECT row_number() OVER (ORDER BY pickup_datetime, dropoff_datetime) AS id, *
        FROM (SELECT DISTINCT {KEY} FROM valid)
    ),
    links AS (
        SELECT a.id, b.id AS other
        FROM trips AS a JOIN trips AS b USING (pickup_location_id, dropoff_location_id)
        WHERE a.vendor_id IS NOT DISTINCT FROM b.vendor_id AND a.id <> b.id
          AND abs(date_sub('second', a.pickup_datetime, b.pickup_datetime)) <= 10
          AND abs(date_sub('second', a.dropoff_datetime, b.dropoff_datetime)) <= 10
    ),
    reached AS (
        FROM links
        UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
    ),
    grouped AS (SELECT id, min(other) AS first_id, count(*) AS group_size FROM reached GROUP BY id)
    SELECT trips.* EXCLUDE (id), earliest.pickup_datetime AS group_pickup,
           earliest.dropoff_datetime AS group_dropoff, group_size
    FROM trips JOIN grouped USING (id) JOIN trips AS earliest ON earliest.id = first_id"""

LATE_ROWS_BY_FILE = f"""{WITH_TRIPS}
    SELECT service_type, source_file,
           ((file_period[:4]::INT - year) * 12 + file_period[6:]::INT - month) AS months_late,
           count(*) AS row_count,
           row_count / sum(row_count) OVER (PARTITION BY service_type, source_file) AS file_share
    FROM records GROUP BY service_type, source_file, months_late"""

LOAD_GAPS = f"""{WITH_TRIPS},
    days AS (
        SELECT service_type, pickup_datetime::DATE AS day FROM records WHERE year IN (2019, 2020)
        UNION SELECT * FROM (VALUES ('yellow'), ('green')),
                            (VALUES (DATE '2018-12-31'), (DATE '2021-01-01'))
    )
    SELECT service_type, day + 1 AS first_day,
           lead(day) OVER (PARTITION BY service_type ORDER BY day) - 1 AS last_day,
           (last_day - day)::INT AS missing_days
    FROM days QUALIFY missing_days > 0"""

RAW_TO_FACT_FUNNEL = f"""{WITH_TRIPS},
    stages AS (
        SELECT service_type, year, month, 1 AS is_raw, 0 AS is_valid, 0 AS is_kept FROM records
        UNION ALL SELECT service_type, year, month, 0, 1, 0 FROM valid
        UNION ALL SELECT service_type, year, month, 0, 0, 1 FROM fact
    )
    SELECT service_type, year, month, sum(is_raw)::BIGINT AS raw_rows,
           sum(is_raw - is_valid)::BIGINT AS rejected_rows,
           sum(is_valid - is_kept)::BIGINT AS duplicate_rows, sum(is_kept)::BIGINT AS fact_rows
    FROM stages GROUP BY ALL"""

REVERSAL_MATCHING = f"""{WITH_TRIPS},
    numbered AS (
        SELECT *, (service_type, {KEY})::VARCHAR AS trip,
               row_number() OVER (PARTITION BY service_type, {KEY}, total_amount) AS copy
        FROM records
    )
    SELECT r.service_type, r.year, r.month, count(*) AS reversals, count(c.trip) AS matched,
           count(*) - count(c.trip) AS unmatched,
           coalesce(sum(c.total_amount::DECIMAL(30, 2)), 0)::DOUBLE AS cancelled_amount
    FROM numbered AS r LEFT JOIN numbered AS c
      ON c.trip = r.trip AND c.copy = r.copy AND c.total_amount = -r.total_amount
    WHERE r.total_amount < 0 GROUP BY ALL"""

LAKE_MART_RECONCILIATION = f"""{WITH_LAKE},
    sides AS (
        SELECT month, service_type, 1 AS side, coalesce(exact_total, 0) AS total FROM lake
        UNION ALL SELECT month, service_type, -1, total_amount FROM fact WHERE year = 2020
    )
    SELECT month, service_type, count(*) FILTER (side = 1) AS lake_trips,
           count(*) FILTER (side = -1) AS mart_trips, sum(side)::BIGINT AS trip_difference,
           sum(if(side = 1, total, 0))::DOUBLE AS lake_revenue,
           sum(if(side = -1, total, 0))::DOUBLE AS mart_revenue,
           sum(if(side = 1, total, -total))::DOUBLE AS revenue_difference
    FROM sides GROUP BY ALL"""
