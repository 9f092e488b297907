"""Independent DuckDB SQL that computes the expected results of the load queries from the dataset."""

from cabstand.plans.expected_sql import KEY, WITH_TRIPS


def _split_fields_sql(line: str) -> str:
    raw_fields_sql = (
        f"""regexp_extract_all(',' || {line}, ',((?:[^,"]|"[^"]*"?)*)', 1)"""
    )
    return f"""[replace(field, '"', '') FOR field IN {raw_fields_sql}]"""


def _typed_columns_sql(sql_type: str, *names: str) -> str:
    value_sql = "split_part(value, '.', 1)" if sql_type == "BIGINT" else "value"
    return ", ".join(
        f"try_cast(max({value_sql}) FILTER (field = '{name}') AS {sql_type}) AS {name}"
        for name in names
    )


FILES_AND_LINES = f"""
    files AS (
        SELECT file_name, split_part(file_name, '_', 1) AS service_type,
               file_name[-14:-11]::INT AS file_year, file_name[-9:-8]::INT AS file_month,
               {_split_fields_sql("header_line")} AS header,
               regexp_split_to_array(if(file_name LIKE 'yellow%',
                   'vendorid tpep_pickup_datetime tpep_dropoff_datetime passenger_count
                    trip_distance ratecodeid store_and_fwd_flag pulocationid dolocationid
                    payment_type fare_amount extra mta_tax tip_amount tolls_amount
                    improvement_surcharge total_amount congestion_surcharge',
                   'vendorid lpep_pickup_datetime lpep_dropoff_datetime store_and_fwd_flag
                    ratecodeid pulocationid dolocationid passenger_count trip_distance fare_amount
                    extra mta_tax tip_amount tolls_amount ehail_fee improvement_surcharge
                    total_amount payment_type trip_type congestion_surcharge'
               ), '[[:space:]]+') AS standard
        FROM csv_files
    ),
    lines AS (
        SELECT *, {_split_fields_sql("line_text")} AS fields
        FROM csv_lines JOIN files USING (file_name) WHERE replace(line_text, ' ', '') <> ''
    )"""

IS_DECIMAL = "regexp_full_match(value, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)')"
IS_TIMESTAMP = "coalesce(strftime(try_cast(value AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = value, FALSE)"
FITS_BIGINT = "try_cast(split_part(value, '.', 1) AS BIGINT) IS NOT NULL"


def _with_parsed_lines(names: str) -> str:
    """Build the ``bound`` CTE: one typed row per line, with field names from the list ``names``."""
    return f"""WITH {FILES_AND_LINES},
    cells AS (
        SELECT line_id, position, lower({names}[position]) AS name,
               regexp_replace(name, '^.pep_', '') AS field, nullif(fields[position], '') AS value
        FROM lines, unnest(range(1, len({names}) + 1)) AS positions(position)
        WHERE list_contains(standard, name)
    ),
    typed AS (
        SELECT line_id,
               arg_min(name, position) FILTER (value IS NOT NULL AND NOT CASE
                   WHEN field = 'store_and_fwd_flag' THEN TRUE
                   WHEN field LIKE '%datetime' THEN {IS_TIMESTAMP}
                   WHEN regexp_matches(field, '(id|type|count)$')
                       THEN regexp_full_match(value, '-?[0-9]+([.]0+)?') AND {FITS_BIGINT}
                   ELSE {IS_DECIMAL} END) AS bad_column,
               {_typed_columns_sql("BIGINT", "vendorid")},
               {_typed_columns_sql("TIMESTAMP", "pickup_datetime", "dropoff_datetime")},
               {_typed_columns_sql("BIGINT", "passenger_count")},
               {_typed_columns_sql("DOUBLE", "trip_distance")},
               {_typed_columns_sql("BIGINT", "ratecodeid")},
               {_typed_columns_sql("VARCHAR", "store_and_fwd_flag")},
               {_typed_columns_sql("BIGINT", "pulocationid", "dolocationid", "payment_type", "trip_type")},
               {_typed_columns_sql("DOUBLE", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount")},
               {_typed_columns_sql("DOUBLE", "ehail_fee", "improvement_surcharge", "total_amount")},
               {_typed_columns_sql("DOUBLE", "congestion_surcharge")}
        FROM cells GROUP BY line_id
    ),
    bound AS (
        SELECT line_id, line_text, len(fields) - len({names}) AS surplus, file_name, service_type,
               typed.* EXCLUDE (line_id)
        FROM lines LEFT JOIN typed USING (line_id)
    )"""


WITH_PARSED_BY_POSITION = _with_parsed_lines("standard")
WITH_PARSED_BY_NAME = f"""{_with_parsed_lines("header")},
    bad AS (SELECT * FROM bound WHERE surplus > 0 OR bad_column IS NOT NULL),
    converted AS (
        SELECT * EXCLUDE (line_id, line_text, surplus, bad_column)
        FROM bound ANTI JOIN bad USING (file_name)
    )"""

TRIP_FINGERPRINT = """md5(concat(vendor_id, pickup_datetime || '+00', dropoff_datetime || '+00',
                                 pickup_location_id, dropoff_location_id))"""

PRICED_FINGERPRINT = """md5(concat(
    vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
    regexp_replace(fare_amount::DECIMAL(30, 6)::VARCHAR, '[.]?0+$', ''),
    regexp_replace(trip_distance::DECIMAL(30, 6)::VARCHAR, '[.]?0+$', '')))"""


def trip_tables_sql(source_table: str) -> str:
    """Build ``yellow_trips`` and ``green_trips`` CTEs from the typed CSV rows in ``source_table``."""
    return ", ".join(f"""{service}_trips AS (
            SELECT * EXCLUDE (service_type, file_name)
                     RENAME (pickup_datetime AS {prefix}_pickup_datetime,
                             dropoff_datetime AS {prefix}_dropoff_datetime),
                   split_part(file_name, '.', 1) AS source_file
            FROM {source_table} WHERE service_type = '{service}'
        )""" for service, prefix in (("yellow", "tpep"), ("green", "lpep")))


def _merged(failure_condition: str, fingerprint: str) -> str:
    return f"""{WITH_PARSED_BY_POSITION},
    requested AS (
        SELECT run_id, bound.*, vendorid AS vendor_id, pulocationid AS pickup_location_id,
               dolocationid AS dropoff_location_id
        FROM load_runs JOIN files USING (service_type, file_year, file_month)
                       JOIN bound USING (file_name)
        WHERE file_name NOT IN (SELECT file_name FROM bound WHERE {failure_condition})
    )
    SELECT service_type, {fingerprint} AS unique_row_id, file_name[:-4] AS filename, {KEY},
           passenger_count, trip_distance, fare_amount, total_amount
    FROM requested
    QUALIFY run_id = min(run_id) OVER (PARTITION BY service_type, unique_row_id)"""


INGEST_CSV_TO_DATABASE = f"""{WITH_PARSED_BY_NAME}
    SELECT converted.service_type, pickup_datetime::DATE AS pickup_date, count(*) AS row_count,
           sum(passenger_count)::BIGINT AS passengers,
           sum(total_amount::DECIMAL(30, 6))::DOUBLE AS total_amount
    FROM load_runs JOIN files USING (service_type, file_year, file_month)
                   JOIN converted USING (file_name)
    GROUP BY ALL"""

CONVERT_CSV_TO_PARQUET = f"{WITH_PARSED_BY_NAME} SELECT * FROM converted"

BACKFILL_MONTHS = f"""{WITH_PARSED_BY_NAME}
    SELECT service_type, file_year::INT AS file_year, file_month::INT AS file_month,
           CASE WHEN file_name IS NULL THEN 'skip'
                WHEN is_bad THEN 'error' ELSE 'ok' END AS status,
           if(status = 'ok', coalesce(n, 0), NULL) AS row_count
    FROM (FROM (VALUES ('yellow'), ('green')) AS services(service_type),
               range(2019, 2022) AS years(file_year), range(1, 13) AS months(file_month))
    LEFT JOIN files USING (service_type, file_year, file_month)
    LEFT JOIN (SELECT DISTINCT file_name, TRUE AS is_bad FROM bad) USING (file_name)
    LEFT JOIN (SELECT file_name, count(*) AS n FROM converted GROUP BY ALL) USING (file_name)"""

STAGED_MERGE_LOAD = _merged(
    "surplus <> 0 OR bad_column IS NOT NULL", PRICED_FINGERPRINT
)

PARTITIONED_MERGE_LOAD = _merged(
    "surplus < 0 OR bad_column IS NOT NULL", TRIP_FINGERPRINT
)

MERGE_LOAD_RESTART = f"""{WITH_TRIPS},
    offered AS (
        SELECT run_id, run_id = min(run_id) OVER (
                   PARTITION BY records.service_type, {TRIP_FINGERPRINT}) AS inserted
        FROM load_runs AS runs JOIN records
          ON source_file = printf('%s_tripdata_%04d-%02d', runs.service_type, file_year, file_month)
    )
    SELECT run_id, service_type, count(inserted) AS rows_read,
           count(*) FILTER (inserted) AS rows_inserted,
           count(*) FILTER (NOT inserted) AS rows_skipped,
           (sum(rows_inserted) OVER (PARTITION BY service_type ORDER BY run_id))::BIGINT
               AS target_rows
    FROM load_runs LEFT JOIN offered USING (run_id) GROUP BY run_id, service_type"""

UPSERT_CORRECTED_TRIPS = f"""{WITH_TRIPS}
    SELECT service_type, {KEY}, source_file, min(source_file) OVER trip AS first_file,
           trip_distance, fare_amount, total_amount
    FROM records
    WINDOW trip AS (PARTITION BY service_type, {KEY})
    QUALIFY row_number() OVER (
        trip ORDER BY source_file DESC, total_amount DESC, fare_amount DESC, trip_distance DESC
    ) = 1"""

CSV_QUARANTINE = f"""{WITH_PARSED_BY_NAME}
    SELECT line_id, file_name, if(surplus > 0, 'surplus_fields', 'bad_value') AS reason,
           if(surplus > 0, NULL, bad_column) AS column_name, line_text
    FROM bad"""

CSV_INFERRED_SCHEMA = f"""WITH {FILES_AND_LINES},
    columns AS (
        SELECT file_name, position, header[position] AS column_name,
               list_position(standard, lower(header[position])) AS standard_position
        FROM files, unnest(range(1, len(header) + 1)) AS positions(position)
    ),
    cells AS (
        SELECT columns.*, line_id, nullif(fields[position], '') AS value
        FROM columns LEFT JOIN (FROM lines WHERE len(fields) = len(header)) USING (file_name)
    )
    SELECT file_name, position::INT AS column_position, column_name,
           CASE WHEN count(value) = 0 THEN 'string'
                WHEN count(value) = count_if(regexp_full_match(value, '-?[0-9]+')
                                             AND {FITS_BIGINT}) THEN 'bigint'
                WHEN count(value) = count_if({IS_DECIMAL}) THEN 'double'
                WHEN count(value) = count_if({IS_TIMESTAMP}) THEN 'timestamp'
                ELSE 'string' END AS inferred_type,
           standard_position, count(line_id) AS row_count,
           count(line_id) - count(value) AS null_count
    FROM cells GROUP BY file_name, position, column_name, standard_position"""

CSV_TABLE_DEFINITIONS = f"""
    SELECT file_name,
           printf('CREATE TABLE %s (%s) USING parquet', replace(file_name[:-8], '-', '_'),
                  string_agg(printf('`%s` %s', replace(column_name, '`', '``'),
                                    replace(inferred_type, 'timestamp', 'timestamp_ntz')),
                             ', ' ORDER BY column_position)) AS table_definition
    FROM ({CSV_INFERRED_SCHEMA}) GROUP BY file_name"""
