"""Tests for reading monthly files, lookup tables and JSON documents."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabstand.services import GREEN, YELLOW
from cabstand.sources.csv_binding import parse_by_name, parse_by_position
from cabstand.sources.csv_files import read_csv_months, read_csv_without_schema
from cabstand.sources.json_documents import read_documents, explode_records
from cabstand.sources.literals import inline_table, service_calendar
from cabstand.sources.lookups import LOOKUP_SCHEMAS, export_lookup, read_lookup
from cabstand.sources.months import MonthlyFile, monthly_files
from cabstand.sources.trips import read_raw
from tests.support.builders import csv_header, csv_line, write_landing_csv
from tests.support.results import rows, values

JANUARY, FEBRUARY = monthly_files("green", 2020, "1,2")


def test_monthly_files_returns_all_or_selected_months():
    assert [file.month for file in monthly_files("yellow", 2019)] == list(range(1, 13))
    assert monthly_files("green", 2020, [2]) == [
        MonthlyFile.named("green_tripdata_2020-02.csv.gz")
    ]


@pytest.mark.parametrize(
    ("service", "months"),
    [("blue", "all"), ("green", [13]), ("green", "0"), ("green", [])],
)
def test_unknown_services_and_months_are_rejected(service, months):
    with pytest.raises(ValueError):
        monthly_files(service, 2020, months)


def test_parse_by_name_handles_different_headers_in_one_read(spark, tmp_path):
    write_landing_csv(
        tmp_path, JANUARY, "1.2,2,1.0", "3", header="trip_distance,VendorID,trip_type"
    )
    windows_text = (
        '"vendorid",note,LPEP_PICKUP_DATETIME\r\n4,"a, b",2020-02-01 10:00:00\r\n'
    )
    (tmp_path / "green" / f"{FEBRUARY.stem}.csv").write_bytes(
        windows_text.encode("utf-8-sig")
    )

    parsed_df = parse_by_name(
        read_csv_months(spark, str(tmp_path), monthly_files("green", 2020))
    )

    assert rows(
        parsed_df, "vendorid", "trip_distance", "trip_type", "pickup_datetime", "reason"
    ) == [
        (None, 3.0, None, None, None),
        (2, 1.2, 1, None, None),
        (4, None, None, datetime(2020, 2, 1, 10), None),
    ]


def test_parse_by_name_reports_leftmost_invalid_column(spark, tmp_path):
    # These lines are intentionally malformed.
    write_landing_csv(
        tmp_path,
        JANUARY,
        "x,y",
        "1,y",
        "x,y,z",
        "Extra,VendorID",
        header="Extra,VendorID",
    )
    parsed_df = parse_by_name(read_csv_months(spark, str(tmp_path), [JANUARY]))
    assert rows(parsed_df, "line_text", "reason", "column_name") == [
        ("1,y", "bad_value", "vendorid"),
        ("Extra,VendorID", "bad_value", "extra"),
        ("x,y", "bad_value", "extra"),
        ("x,y,z", "surplus_fields", None),
    ]


@pytest.mark.parametrize(
    ("ignore_surplus", "verdict"), [(True, None), (False, "surplus_fields")]
)
def test_parse_by_position_ignores_header(spark, tmp_path, ignore_surplus, verdict):
    lines = (
        csv_line(service="green"),
        csv_line(service="green", vendorid=2) + ",more",
        "4,",
    )
    write_landing_csv(tmp_path, JANUARY, *lines, header=csv_header(YELLOW))
    files = read_csv_months(spark, str(tmp_path), [JANUARY])
    parsed_df = parse_by_position(files.lines, GREEN, ignore_surplus)
    assert rows(parsed_df, "vendorid", "total_amount", "reason") == [
        (1, 12.0, None),
        (2, 12.0, verdict),
        (4, None, "missing_fields"),
    ]


def test_csv_without_schema_infers_types_or_reads_strings(spark, tmp_path):
    path = tmp_path / "any.csv"
    path.write_text('id,fare,zone\n1,2.5,"Bay, ""East"""\n')
    assert rows(read_csv_without_schema(spark, str(path))) == [(1, 2.5, 'Bay, "East"')]
    strings_df = read_csv_without_schema(spark, str(path), infer_types=False)
    assert rows(strings_df, "id", "fare") == [("1", "2.5")]


def test_read_raw_handles_schema_drift_across_monthly_parquet_files(spark, tmp_path):
    columns_by_file = {
        JANUARY: {
            "VendorID": pa.array([1], "int32"),
            "payment_type": [2.0],
            "ehail_fee": [None],
        },
        FEBRUARY: {
            "vendorid": [2],
            "payment_type": [1],
            "ehail_fee": [1.5],
            "note": ["new"],
        },
    }
    (tmp_path / "green").mkdir()
    for file, columns in columns_by_file.items():
        pq.write_table(pa.table(columns), tmp_path / "green" / f"{file.stem}.parquet")

    raw_df = read_raw(spark, str(tmp_path), GREEN)

    assert raw_df.schema.simpleString() == GREEN.parquet_schema.simpleString()
    assert rows(
        raw_df, "source_file", "vendorid", "payment_type", "ehail_fee", "extra"
    ) == [
        (JANUARY.stem, 1, 2.0, None, None),
        (FEBRUARY.stem, 2, 1.0, 1.5, None),
    ]
    with pytest.raises(FileNotFoundError):
        read_raw(spark, str(tmp_path), YELLOW)


def test_lookup_round_trips_through_csv(spark, tmp_path):
    names = [
        None,
        "",
        "NA",
        "N/A",
        "null",
        " edge ",
        'a "b", c',
        "Île\\",
        "two\nlines",
        "#1",
    ]
    zones = [(zone_id, name, name, name) for zone_id, name in enumerate(names)]
    lookup_df = inline_table(spark, zones, LOOKUP_SCHEMAS["zone_lookup"])
    export_lookup(lookup_df, str(tmp_path), "zone_lookup")
    assert rows(read_lookup(spark, str(tmp_path), "zone_lookup")) == zones


def test_explode_records_reads_named_or_top_level_array(spark, tmp_path):
    (tmp_path / "named.json").write_text('{\n "items": [\n  7,\n  {"id": 1}\n ]\n}')
    (tmp_path / "bare.json").write_text('[{"id": 2}]')
    documents_df = read_documents(spark, str(tmp_path))
    columns = ("file_name", "record_index", "int(record.id)")
    assert rows(explode_records(documents_df, "items"), *columns) == [
        ("named.json", 1, 1)
    ]
    assert rows(explode_records(documents_df, None), *columns) == [("bare.json", 0, 2)]


def test_inline_table_adds_constants_and_calendar_range_is_inclusive(spark):
    assert rows(inline_table(spark, [(1, 3)], "day int, passengers int", month=12)) == [
        (1, 3, 12)
    ]
    calendar_df = service_calendar(spark, date(2020, 2, 28), date(2020, 3, 1))
    assert values(calendar_df, "day(pickup_date)") == [1, 1, 28, 28, 29, 29]


def test_multi_split_read_drops_only_first_line_of_each_file(spark, tmp_path):
    # Intentionally malformed input: repeated headers and lines with control characters.
    lines = ["a,b", "\t", "\0", "\x1a", "1\x1f\x1e2", ""] * 200
    (tmp_path / "green").mkdir()
    for file in (JANUARY, FEBRUARY):
        (tmp_path / f"green/{file.stem}.csv").write_text("\n".join(lines) + "\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "0")

    lines_df = read_csv_months(session, str(tmp_path), [JANUARY, FEBRUARY]).lines

    assert rows(lines_df, "line_id", "line_text") == sorted(
        [*enumerate(lines[1:], 2)] * 2
    )
