"""Expected results of the report queries, as independent DuckDB SQL over the dataset."""

from cabstand.plans.expected_sql import KEY, VENDOR_NAME, WITH_TRIPS

_RATE_CODES = """
    rate_codes(rate_code_id, rate_code_description, rate_code_group) AS (VALUES
        (1::BIGINT, 'Standard rate', 'Standard'), (2, 'JFK', 'Airport'), (3, 'Newark', 'Airport'),
        (4, 'Nassau or Westchester', 'Outer zone'), (5, 'Negotiated fare', 'Special'),
        (6, 'Group ride', 'Special'), (99, 'Unknown', 'Unknown')
    )"""

TRIPS_STAR_JOIN = f"""{WITH_TRIPS}, {_RATE_CODES}
    SELECT {KEY}, service_type, total_amount::DOUBLE AS total_amount, {VENDOR_NAME},
           origin.borough AS pickup_borough, origin.zone AS pickup_zone,
           destination.borough AS dropoff_borough, destination.zone AS dropoff_zone,
           description AS payment_type_description, rate_code_group
    FROM fact LEFT JOIN zone_lookup AS origin ON origin.locationid = pickup_location_id
              LEFT JOIN zone_lookup AS destination ON destination.locationid = dropoff_location_id
              LEFT JOIN payment_lookup USING (payment_type)
              LEFT JOIN rate_codes USING (rate_code_id)"""

DASHBOARD_OVERVIEW = f"""{WITH_TRIPS}
    SELECT grouping(year, service_type, borough)::INT AS rollup_level, year, service_type,
           borough AS pickup_borough, count(*) AS total_trips,
           sum(total_amount)::DOUBLE AS total_revenue, avg(fare_amount) AS avg_fare,
           avg(trip_distance) AS avg_distance_miles
    FROM fact LEFT JOIN zone_lookup ON locationid = pickup_location_id
    GROUP BY CUBE (year, service_type, borough) HAVING total_trips > 0"""

TOP_PICKUP_ZONES = f"""{WITH_TRIPS},
    zones AS (
        SELECT service_type, pickup_location_id, borough, zone, count(*) AS total_pickups,
               sum(total_amount) AS revenue
        FROM fact LEFT JOIN zone_lookup ON locationid = pickup_location_id GROUP BY ALL
    )
    SELECT service_type, pickup_location_id, borough AS pickup_borough, zone AS pickup_zone,
           (rank() OVER (peers ORDER BY revenue DESC, pickup_location_id))::INT AS zone_rank,
           total_pickups, revenue::DOUBLE AS total_revenue,
           revenue / nullif(sum(revenue) OVER peers, 0) AS revenue_share
    FROM zones WINDOW peers AS (PARTITION BY service_type, borough) QUALIFY zone_rank <= 5"""

PAYMENT_TYPE_MIX = f"""{WITH_TRIPS}
    SELECT service_type, payment_type_id, description AS payment_type_description,
           count(*) AS trips, trips / sum(trips) OVER (PARTITION BY service_type) AS trip_share,
           sum(total_amount)::DOUBLE AS total_revenue,
           sum(coalesce(tip_amount, 0)) / nullif(sum(fare_amount), 0) AS tip_rate
    FROM fact LEFT JOIN payment_lookup USING (payment_type)
    GROUP BY service_type, payment_type_id, description"""

RATE_CODE_REVENUE = f"""{WITH_TRIPS}, {_RATE_CODES}
    SELECT rate_code_id, rate_code_description, rate_code_group, count(service_type) AS trips,
           coalesce(sum(total_amount), 0)::DOUBLE AS total_revenue
    FROM rate_codes FULL JOIN fact USING (rate_code_id) GROUP BY ALL"""

REVENUE_GROWTH = f"""{WITH_TRIPS},
    months AS (
        SELECT service_type, year, month, year * 12 + month AS number, sum(total_amount) AS revenue
        FROM fact GROUP BY ALL
    )
    SELECT service_type, this.year, this.month, this.revenue::DOUBLE AS total_revenue,
           (sum(other.revenue) FILTER (other.year = this.year AND other.month <= this.month))
               ::DOUBLE AS year_to_date,
           this.revenue / nullif(sum(other.revenue) FILTER (other.number = this.number - 1), 0)
               AS month_ratio,
           this.revenue / nullif(sum(other.revenue) FILTER (other.number = this.number - 12), 0)
               AS year_ratio
    FROM months AS this JOIN months AS other USING (service_type)
    GROUP BY service_type, this.year, this.month, this.revenue"""

DAILY_REVENUE_TREND = f"""{WITH_TRIPS},
    days AS (
        SELECT calendar.service_type, day::DATE AS pickup_date, count(total_amount) AS trips,
               coalesce(sum(total_amount), 0) AS revenue
        FROM (FROM (VALUES ('yellow'), ('green')) AS services(service_type),
                   range(DATE '2019-01-01', DATE '2021-01-01', INTERVAL 1 DAY) AS days(day)
             ) AS calendar
        LEFT JOIN fact ON fact.service_type = calendar.service_type AND pickup_datetime::DATE = day
        GROUP BY ALL
    )
    SELECT service_type, pickup_date, trips, revenue::DOUBLE AS total_revenue,
           avg(revenue) OVER (PARTITION BY service_type ORDER BY pickup_date ROWS 6 PRECEDING)
               AS avg_revenue_7d
    FROM days"""

WEEKDAY_HOUR_DEMAND = f"""{WITH_TRIPS}
    SELECT pickup_location_id, isodow(pickup_datetime)::INT AS pickup_weekday,
           hour(pickup_datetime)::INT AS pickup_hour, count(*) AS trips,
           sum(passenger_count)::BIGINT AS passengers,
           sum(trip_distance)::DOUBLE * 3600 / sum(seconds) AS speed_mph
    FROM fact GROUP BY ALL"""

PEAK_CONCURRENT_TRIPS = f"""{WITH_TRIPS},
    events AS (
        SELECT service_type, pickup_datetime AS instant, 1 AS step FROM fact
        UNION ALL SELECT service_type, dropoff_datetime, -1 FROM fact
        UNION ALL SELECT service_type, (pickup_datetime::DATE + unnest([1, 2]))::TIMESTAMP, 0
        FROM fact
    ),
    levels AS (
        SELECT service_type, instant,
               sum(sum(step)) OVER (PARTITION BY service_type ORDER BY instant) AS under_way
        FROM events GROUP BY service_type, instant
    )
    SELECT service_type, instant::DATE AS trip_date, under_way::BIGINT AS peak_trips,
           instant AS peak_time
    FROM levels WHERE under_way > 0
    QUALIFY row_number() OVER (
        PARTITION BY service_type, trip_date ORDER BY under_way DESC, instant) = 1"""

ROUTE_MATRIX = f"""{WITH_TRIPS}
    SELECT pickup_location_id, dropoff_location_id, count(*) AS trips,
           sum(total_amount)::DOUBLE AS total_revenue,
           list_sort(list(trip_duration))[(count(*) + 1) // 2] AS median_minutes,
           list_sort(list(trip_duration))[(9 * count(*) + 9) // 10] AS p90_minutes
    FROM fact GROUP BY pickup_location_id, dropoff_location_id"""

ROUTE_FARE_OUTLIERS = f"""{WITH_TRIPS},
    routes AS (
        SELECT pickup_location_id, dropoff_location_id, count(*) AS route_trips,
               list_sort(list(fare_amount))[(count(*) + 3) // 4] AS q1,
               list_sort(list(fare_amount))[(3 * count(*) + 3) // 4] AS q3
        FROM fact GROUP BY pickup_location_id, dropoff_location_id
    )
    SELECT {KEY}, service_type, fare_amount::DOUBLE AS fare_amount,
           (q3 + 3 * (q3 - q1))::DOUBLE AS fare_limit, route_trips
    FROM fact JOIN routes USING (pickup_location_id, dropoff_location_id)
    WHERE fact.fare_amount > q3 + 3 * (q3 - q1)"""

APPROX_BUSIEST_ROUTES = f"""{WITH_TRIPS}
    SELECT service_type, pickup_location_id, dropoff_location_id, count(*) AS estimated_trips,
           (sum(count(*)) OVER (PARTITION BY service_type))::BIGINT AS service_trips
    FROM valid GROUP BY service_type, pickup_location_id, dropoff_location_id
    QUALIFY estimated_trips >= 0.002 * service_trips"""

EXACT_DISTINCT_TRIPS = f"""{WITH_TRIPS}
    SELECT service_type, coalesce(source_file, 'all') AS source_file, count(*) AS row_count,
           count(DISTINCT ({KEY})) AS distinct_trips
    FROM records GROUP BY service_type, ROLLUP (records.source_file)"""

SORTED_FARES_PER_ZONE = f"""{WITH_TRIPS}
    SELECT service_type, pickup_location_id, list_sort(list(fare_amount::DOUBLE)) AS fares
    FROM valid GROUP BY service_type, pickup_location_id"""
