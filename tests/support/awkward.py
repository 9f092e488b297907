"""Synthetic edge-case test data for every rule, including deliberately malformed rows."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from cabstand.services import GREEN, SERVICES
from tests.support.builders import (
    csv_header,
    csv_line,
    make_csv_tables,
    make_raw_table,
    trip,
)

_FIRST_ID = 10**9
_NOON = datetime(2020, 6, 1, 12)

TRIPS = (
    # Boundary values for durations, years and measures.
    *(
        trip("2020-01-10 08:00:00", seconds)
        for seconds in (-30, 0, 59, 60, 86_459, 86_460)
    ),
    trip("2018-12-31 23:59:59", file="2019-01"),
    trip("2019-01-01 00:00:00"),
    trip("2020-12-31 23:59:59", 86_400),
    trip("2021-01-01 00:00:00", file="2020-12"),
    trip("2086-02-03 10:00:00", file="2020-03"),
    trip("2020-01-11 08:00:00", trip_distance=0),
    trip(
        "2020-01-11 09:00:00",
        fare_amount=0,
        tip_amount=0,
        total_amount=0,
        payment_type=77,
    ),
    trip("2020-01-11 10:00:00", fare_amount=-0.01),
    trip("2020-01-11 11:00:00", passenger_count=0),
    trip("2020-01-11 12:00:00", passenger_count=2**31, ratecodeid=2**33),
    trip(
        "2020-01-11 13:00:00",
        fare_amount=98_765_432_109.87,
        total_amount=98_765_432_111.87,
    ),
    # Local times skipped or repeated by New York's DST transitions.
    trip("2020-03-08 02:30:00"),
    trip("2020-11-01 00:55:00", 7_200),
    # Boundaries of the date ranges that the layout queries filter on.
    trip("2019-05-31 23:59:59", vendorid=7),
    trip("2019-06-01 00:00:00", vendorid=None),
    trip("2019-06-30 23:59:59", vendorid=8),
    trip("2019-07-01 00:00:00", vendorid=9),
    # Nulls, and records with only one timestamp, which share a fingerprint.
    trip(None),
    trip(None, file="2020-04"),
    trip(None, file="2020-06", dropoff_datetime=_NOON),
    trip(str(_NOON), file="2020-11", dropoff_datetime=None),
    trip("2020-02-01 08:00:00", pulocationid=None, total_amount=None),
    # One trip with a null vendor: duplicated, corrected in later files, and in both services.
    trip("2019-11-05 08:00:00", vendorid=None),
    trip("2019-11-05 08:00:00", vendorid=None),
    trip("2019-11-05 08:00:00", vendorid=None, file="2020-03", total_amount=11),
    trip(
        "2019-11-05 08:00:00",
        vendorid=None,
        file="2020-11",
        service="green",
        total_amount=30,
    ),
    # An exact duplicate, and ties broken only by trailing sort columns and null ordering.
    *[trip("2020-03-06 07:00:00")] * 2,
    trip("2020-03-06 08:00:00", tip_amount=None),
    trip("2020-03-06 08:00:00", ratecodeid=None, store_and_fwd_flag="y"),
    trip("2020-03-06 08:00:00", ratecodeid=None, store_and_fwd_flag=" Y"),
    trip("2020-03-07 08:00:00", service="green", trip_type=3, store_and_fwd_flag=""),
    # Distinct trips whose fingerprints collide.
    trip("2020-03-09 08:00:00", pulocationid=1, dolocationid=23),
    trip("2020-03-09 08:00:00", pulocationid=12, dolocationid=3, file="2020-04"),
    # Two reversals of a single charge.
    trip("2020-03-10 08:00:00"),
    *[trip("2020-03-10 08:00:00", fare_amount=-10, total_amount=-12)] * 2,
    # A chain of near duplicates across midnight, in a zone missing from the lookup table.
    trip("2020-03-31 23:59:52", pulocationid=-5),
    trip("2020-04-01 00:00:02", pulocationid=-5),
    trip("2020-04-01 00:00:12", pulocationid=-5),
    trip("2020-04-01 00:00:23", pulocationid=-5),
)

CSV_FILES = {
    "yellow_tripdata_2020-03.csv.gz": [
        csv_header(),
        csv_line(),
        csv_line(),
        "",
        "   ",
        csv_line(vendorid="2.0", trip_distance=".70", fare_amount="10000000.50"),
        csv_line("2020-03-08 02:30:00", store_and_fwd_flag='"Y, then N"', extra='""'),
        csv_line(None, fare_amount="-0.0"),
    ],
    "yellow_tripdata_2020-04.csv.gz": [
        csv_header().upper(),
        csv_line(),
        csv_line(fare_amount=9.5),
        csv_line("2020-04-02 09:00:00", store_and_fwd_flag=" Y", total_amount=1.125),
    ],
    "yellow_tripdata_2020-05.csv.gz": [
        csv_header(),
        csv_line("2020-05-01 09:00:00") + ",surplus",
    ],
    "yellow_tripdata_2020-06.csv.gz": [
        csv_header(),
        csv_line("2020-06-01 09:00:00"),
        csv_header(),
        csv_line(vendorid=2**63),
        csv_line(fare_amount="1e3", total_amount="NaN"),
        csv_line(dropoff_datetime="2020-02-30 10:00:00"),
        csv_line(dropoff_datetime="2020-03-05"),
        csv_line(passenger_count=" 1"),
        "# no comment",
    ],
    "yellow_tripdata_2020-07.csv.gz": [csv_header(), "1,2020-07-01 09:00:00"],
    # Lines that look blank but are not, and one with control characters in total_amount.
    "yellow_tripdata_2020-08.csv.gz": [csv_header(), csv_line(), "\t"],
    "yellow_tripdata_2020-09.csv.gz": [csv_header(), csv_line(), "\0\0\0"],
    "yellow_tripdata_2020-10.csv.gz": [csv_header(), csv_line(), "\x1a"],
    "yellow_tripdata_2020-12.csv.gz": [
        csv_header(),
        csv_line(total_amount="\x1f\x1e12"),
    ],
    "yellow_tripdata_2021-01.csv.gz": [csv_header(), csv_header()],
    "green_tripdata_2020-03.csv.gz": [csv_header(GREEN), csv_line(service="green")],
    "green_tripdata_2020-04.csv.gz": [csv_header(GREEN)],
    "green_tripdata_2020-05.csv.gz": [
        '"trip_type","note","VendorID","lpep_pickup_datetime"',
        '"2","a, b","1","2020-05-01 09:00:00"',
    ],
}

REQUESTS = (
    *(("yellow", month) for month in (8, 9, 10, 12, 4, 3, 5, 6, 4, 7, 11)),
    *(("green", month) for month in (3, 4)),
)

FEEDS = (
    None,
    '{"products": [{"brand": "Cut',
    '{"error": "busy"}',
    '{"products": []}',
    '{"products": [{"brand": "Late", "price": 1}]} and more',
    '{"products": [\n  {"brand": "Caf\\u00e9", "price": 1.01}\n]}',
    '{"products": [{"brand": "Café", "price": "1"}, {"brand": null, "price": 2e1}]}',
    '{"products": [{"price": 3}, {"brand": "N/A", "price": "free"}]}',
    '{"products": [7, {"Brand": "x", "accessory": {"brand": "y", "price": 1}}, {"brand": ""}]}',
    '{"products": [{"brand": "Refund", "price": -0.005}, {"brand": "Refund", "price": null}]}',
)


def write_dataset(
    output_dir: Path, sample_dir: Path, with_sample: bool, with_awkward: bool
) -> str:
    """Write a dataset with the sample's lookup tables plus sample rows, edge-case rows, or both."""
    extra_rows = _build_edge_case_tables() if with_awkward else {}
    for name in ("zone_lookup", "payment_lookup"):
        pq.write_table(
            pq.read_table(sample_dir / f"{name}.parquet"),
            output_dir / f"{name}.parquet",
        )
    for name in _build_edge_case_tables():
        table = pq.read_table(sample_dir / f"{name}.parquet")
        if not with_sample:
            table = table.schema.empty_table()
        if "file_name" in table.column_names:
            table = table.filter(~pc.field("file_name").isin(list(CSV_FILES)))
        extra_table = pa.Table.from_pylist(extra_rows.get(name, []), table.schema)
        pq.write_table(
            pa.concat_tables([table, extra_table]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _build_edge_case_tables() -> dict[str, list[dict]]:
    request_defaults = {"requested_at": _NOON, "file_year": 2020}
    return {
        **{
            f"{service.name}_trips": make_raw_table(service, TRIPS).to_pylist()
            for service in SERVICES
        },
        **make_csv_tables(CSV_FILES, _FIRST_ID),
        "load_runs": [
            {
                **request_defaults,
                "run_id": run_id,
                "service_type": service,
                "file_month": month,
            }
            for run_id, (service, month) in enumerate(REQUESTS, _FIRST_ID)
        ],
        "product_feeds": [
            {"feed_id": feed_id, "fetched_at": _NOON, "body": body}
            for feed_id, body in enumerate(FEEDS, _FIRST_ID)
        ],
    }
