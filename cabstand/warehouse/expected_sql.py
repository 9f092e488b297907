"""Reference DuckDB SQL that independently computes the expected results of the warehouse queries."""

from cabstand.loading.expected_sql import WITH_PARSED_BY_POSITION, trip_tables_sql
from cabstand.plans.expected_sql import KEY, MART_MONTH_REVENUE, WITH_TRIPS, fact_sql

_WITH_EXTERNAL = f"""{WITH_PARSED_BY_POSITION},
    external_rows AS (
        SELECT * FROM bound
        WHERE surplus = 0 AND bad_column IS NULL AND file_name[-14:-11] IN ('2019', '2020')
    )"""

EXTERNAL_TRIP_TABLES = f"""{_WITH_EXTERNAL}
    SELECT 'external_' || service_type || '_tripdata' AS table_name, file_name,
           count(*) AS row_count, min(pickup_datetime) AS first_pickup,
           max(pickup_datetime) AS last_pickup,
           sum(total_amount::DECIMAL(30, 6))::DOUBLE AS total_amount
    FROM external_rows GROUP BY ALL"""

CSV_TO_REVENUE_MART = f"""{_WITH_EXTERNAL}, {trip_tables_sql("external_rows")}
    SELECT * FROM ({MART_MONTH_REVENUE})"""

BUILD_STAR_SCHEMA = f"""{WITH_TRIPS}
    SELECT * FROM (VALUES
        ('stg_yellow_trips', 'staging', 'view',
         (SELECT count(*) FROM valid WHERE service_type = 'yellow')),
        ('stg_green_trips', 'staging', 'view',
         (SELECT count(*) FROM valid WHERE service_type = 'green')),
        ('trips_union', 'intermediate', 'view', (SELECT count(*) FROM valid)),
        ('fact_trips', 'marts', 'table', (SELECT count(*) FROM fact)),
        ('dim_vendor', 'marts', 'table', (SELECT count(DISTINCT [vendor_id]) FROM valid)),
        ('dim_zones', 'marts', 'table', (SELECT count(*) FROM zone_lookup)),
        ('dim_payment_type', 'marts', 'table', (SELECT count(*) FROM payment_lookup)),
        ('dim_rate_code', 'marts', 'table', 7),
        ('mart_month_revenue', 'marts', 'table',
         (SELECT count(DISTINCT (year, month, service_type)) FROM fact)),
        ('mart_zones_stats', 'marts', 'table',
         (SELECT count(DISTINCT (service_type, pickup_location_id)) FROM fact))
    ) AS models(model, layer, kind, row_count)"""

QUALITY_REPORT = f"""{WITH_TRIPS},
    rate_codes(id) AS (SELECT unnest([1, 2, 3, 4, 5, 6, 99])),
    vendors AS (SELECT DISTINCT vendor_id FROM valid),
    counted(model, column_name, check_name, failures) AS (VALUES
        ('dim_vendor', 'vendor_id', 'not_null',
         (SELECT count(*) - count(vendor_id) FROM vendors)),
        ('dim_vendor', 'vendor_name', 'not_null',
         (SELECT count(*) FROM vendors WHERE coalesce(vendor_id, 0) NOT IN (1, 2, 4))),
        ('dim_zones', 'borough', 'not_null', (SELECT count(*) - count(borough) FROM zone_lookup)),
        ('dim_zones', 'zone', 'not_null', (SELECT count(*) - count(zone) FROM zone_lookup)),
        ('dim_zones', 'service_zone', 'not_null',
         (SELECT count(*) - count(service_zone) FROM zone_lookup)),
        ('dim_payment_type', 'payment_type_description', 'not_null',
         (SELECT count(*) - count(description) FROM payment_lookup)),
        ('fact_trips', 'vendor_id', 'not_null', (SELECT count(*) - count(vendor_id) FROM fact)),
        ('fact_trips', 'rate_code_id', 'not_null',
         (SELECT count(*) - count(rate_code_id) FROM fact)),
        ('fact_trips', 'payment_type_id', 'not_null',
         (SELECT count(*) - count(payment_type_id) FROM fact)),
        ('fact_trips', 'rate_code_id', 'relationships',
         (SELECT count(rate_code_id) FROM fact ANTI JOIN rate_codes ON id = rate_code_id)),
        ('fact_trips', 'payment_type_id', 'relationships',
         (SELECT count(payment_type) FROM fact ANTI JOIN payment_lookup USING (payment_type))),
        ('fact_trips', 'pickup_location_id', 'relationships',
         (SELECT count(*) FROM fact ANTI JOIN zone_lookup ON locationid = pickup_location_id)),
        ('fact_trips', 'dropoff_location_id', 'relationships',
         (SELECT count(*) FROM fact ANTI JOIN zone_lookup ON locationid = dropoff_location_id))
    ),
    true_by_construction(model, column_name, check_names) AS (VALUES
        ('dim_vendor', 'vendor_id', ['unique']),
        ('dim_zones', 'location_id', ['unique', 'not_null']),
        ('dim_payment_type', 'payment_type_id', ['unique', 'not_null']),
        ('dim_rate_code', 'rate_code_id', ['unique', 'not_null']),
        ('dim_rate_code', 'rate_code_description', ['not_null']),
        ('dim_rate_code', 'rate_code_group', ['not_null', 'accepted_values']),
        ('trips_union', 'service_type', ['not_null', 'accepted_values']),
        ('fact_trips', 'trip_id', ['unique', 'not_null']),
        ('fact_trips', 'vendor_id', ['relationships']),
        ('fact_trips', 'pickup_location_id', ['not_null']),
        ('fact_trips', 'dropoff_location_id', ['not_null']),
        ('fact_trips', 'pickup_datetime', ['not_null']),
        ('fact_trips', 'dropoff_datetime', ['not_null']),
        ('fact_trips', 'service_type', ['not_null', 'accepted_values']),
        ('fact_trips', '', ['measures', 'duration']),
        ('mart_month_revenue', '', ['mart_matches_fact'])
    )
    SELECT *, CASE WHEN failures = 0 THEN 'pass'
                   WHEN check_name = 'relationships' THEN 'warn' ELSE 'error' END AS status
    FROM (FROM counted UNION ALL
          SELECT model, column_name, unnest(check_names), 0 FROM true_by_construction)"""

ROWS_PER_PICKUP_DAY = f"""{WITH_TRIPS}
    SELECT service_type || '_tripdata_partitioned' AS table_name,
           pickup_datetime::DATE AS partition_date, count(*) AS total_rows
    FROM records GROUP BY ALL"""

VENDORS_IN_DATE_RANGE = """
    SELECT DISTINCT unnest(['plain', 'partitioned']) AS layout, vendorid AS vendor_id
    FROM yellow_trips WHERE tpep_pickup_datetime::DATE BETWEEN '2019-06-01' AND '2019-06-30'"""

CLUSTERED_VENDOR_COUNT = """
    SELECT unnest(['partitioned', 'clustered']) AS layout, count(*) AS trips
    FROM yellow_trips
    WHERE vendorid = 1 AND tpep_pickup_datetime::DATE BETWEEN '2019-06-01' AND '2020-12-31'"""

FACT_INCREMENTAL_MERGE = f"""{WITH_TRIPS},
    stored AS (SELECT ({KEY}) AS trip, total_amount AS old_total
               FROM ({fact_sql("file_period <= '2019-12'")}))
    SELECT year, month, count(old_total) AS trips_before,
           count(*) - count(old_total) AS inserted,
           count(*) FILTER (old_total <> total_amount) AS repriced,
           count(*) AS trips_after, sum(total_amount)::DOUBLE AS revenue_after
    FROM fact LEFT JOIN stored ON trip::VARCHAR = ({KEY})::VARCHAR GROUP BY ALL"""

MART_INCREMENTAL_REFRESH = f"""{WITH_TRIPS},
    old_mart AS (
        SELECT year, month, service_type, count(*) AS old_trips,
               sum(total_amount)::DOUBLE AS old_revenue
        FROM ({fact_sql("file_period <= '2020-09'")}) GROUP BY ALL
    ),
    new_mart AS (
        SELECT year, month, service_type, count(*) AS new_trips,
               sum(total_amount)::DOUBLE AS new_revenue
        FROM fact GROUP BY ALL
    )
    SELECT year, month, service_type,
           CASE WHEN old_trips IS NULL THEN 'insert' WHEN new_trips IS NULL THEN 'delete'
                ELSE 'update' END AS change_type,
           old_trips, old_revenue, new_trips, new_revenue
    FROM old_mart FULL JOIN new_mart USING (year, month, service_type)
    WHERE old_trips IS DISTINCT FROM new_trips OR old_revenue IS DISTINCT FROM new_revenue"""
