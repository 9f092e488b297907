"""Tests comparing column expressions with plain Python equivalents."""

import csv
import hashlib
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, count_distinct
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType

from cabstand.functions import amounts, codes, csv_fields, file_names, keys, times
from cabstand.plans.fact import TRIP_KEY
from cabstand.sources.literals import inline_table
from tests.support.builders import records, trip
from tests.support.results import rows


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def test_sums_and_means_are_exact_for_cents_fractions_and_large_amounts(spark):
    rng = random.Random(1)
    cases = {
        "cents": [f"{rng.uniform(-50, 500):.2f}" for _ in range(2000)],
        "fractions": ["0.001", "0.000000002", "1.125"],
        "huge": ["98765432109876.5", "1e20"],
        "mixed": ["0.1", "0.2", "0.005", "100000", "99999.99"],
        "half a cent up": ["0.01", "0.02"],
        "half a cent down": ["-0.01", "-0.02"],
    }
    data = [(name, float(text)) for name in cases for text in cases[name]]
    null_rows = [("mixed", None), ("nothing", None)]
    df = inline_table(
        spark, data + null_rows, "name string, amount double"
    ).repartition(5)

    actual = df.groupBy("name").agg(
        amounts.decimal_sum("amount"), amounts.rounded_mean("amount")
    )

    expected = [("nothing", None, None)]
    for name, amount_strings in cases.items():
        total = sum(map(Decimal, amount_strings))
        mean = (total / len(amount_strings)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        expected.append((name, total, float(mean)))
    assert rows(actual) == sorted(expected)


def test_column_decoders_match_registered_sql_functions(spark):
    cases = [(1, "y"), (2, "N"), (4, " Y"), (5, ""), (None, None)]
    df = inline_table(spark, cases, "code bigint, flag string")
    expected = [
        (None, None, "Unknown", "Unknown"),
        (1, "Creative Mobile Technologies", "Street-hail", "Store and forward trip"),
        (2, "VeriFone Inc.", "Dispatch", "Direct trip"),
        (4, "Unknown/Other", "Unknown", "Unknown"),
        (5, None, "Unknown", "Unknown"),
    ]
    decoded = df.select(
        "code",
        codes.vendor_name("code"),
        codes.trip_type_description("code"),
        codes.store_and_fwd_description("flag"),
    )
    codes.register_decoders(spark)
    exprs = (
        "vendor_name(code)",
        "trip_type_description(code)",
        "store_and_fwd_description(flag)",
    )
    assert rows(decoded) == rows(df, "code", *exprs) == expected


def test_split_fields_matches_stdlib_csv_reader(spark):
    rng = random.Random(2)
    fields = ["", "7", " a ", '""', '"x,y"', '",,"', "é", "\\", "$1"]
    lines = {",".join(rng.choices(fields, k=rng.randint(2, 9))) for _ in range(300)}
    lines.add(f'"{"long, " * 20_000}",1')
    df = inline_table(spark, zip(lines), "line string")
    actual = dict(rows(df, "line", csv_fields.split_fields_sql("line")))
    assert actual == {line: next(csv.reader([line])) for line in lines}


@pytest.mark.parametrize(
    ("data_type", "well_formed", "ill_formed"),
    [
        (
            LongType(),
            {"2": 2, "-2.00": -2, str(2**63 - 1): 2**63 - 1},
            ["2.5", " 2", str(2**63)],
        ),
        (
            DoubleType(),
            {"7": 7.0, "-3.5": -3.5, ".70": 0.7},
            ["1e3", "NaN", "1,5", ".", "7d"],
        ),
        (
            TimestampNTZType(),
            {"2020-03-08 02:30:00": datetime(2020, 3, 8, 2, 30)},
            [
                "2020-03-08",
                "2020-02-30 10:00:00",
                "2020-03-08T02:30:00",
                "2020-03-08 24:00:00",
            ],
        ),
        (StringType(), {" Y": " Y"}, []),
    ],
    ids=["whole", "decimal", "time", "text"],
)
def test_parses_only_well_formed_fields(spark, data_type, well_formed, ill_formed):
    expected = well_formed | dict.fromkeys([*ill_formed, ""])
    df = inline_table(spark, zip(expected), "text string")
    assert (
        dict(rows(df, "text", csv_fields.parse_field_sql("text", data_type)))
        == expected
    )


def test_fingerprints_are_md5_of_concatenated_fields(spark):
    df = records(
        spark,
        trip(fare_amount=10_000_000.0, trip_distance=0.5),
        trip(None, vendorid=None, fare_amount=-0.0, trip_distance=None),
    )
    hashed = df.select(
        "vendor_id", keys.trip_fingerprint(TRIP_KEY), keys.priced_fingerprint(TRIP_KEY)
    )
    start = "2020-03-05 10:00:00"
    end = "2020-03-05 10:10:00"
    assert rows(hashed) == [
        (None, md5("1020"), md5("10200")),
        (1, md5(f"1{start}+00{end}+001020"), md5(f"1{start}{end}1020100000000.5")),
    ]


def test_adjacent_id_fields_collide_without_separator(spark):
    routes = [
        trip(pulocationid=1, dolocationid=23),
        trip(pulocationid=12, dolocationid=3),
    ]
    hashes = (
        keys.trip_fingerprint(TRIP_KEY),
        keys.trip_fingerprint(TRIP_KEY, separator="|"),
        keys.surrogate_key(TRIP_KEY),
    )
    assert rows(records(spark, *routes).agg(*map(count_distinct, hashes))) == [
        (1, 2, 2)
    ]


def test_time_functions_use_wall_clock_time_and_truncate_minutes(spark):
    df = records(
        spark, trip("2020-03-08 01:30:00", 7_259), trip("2020-03-08 02:45:10", -119)
    )
    actual = df.select(
        times.hour_start(),
        times.duration_minutes(),
        times.seconds_to_timestamp(times.clock_seconds("pickup_datetime"))
        == col("pickup_datetime"),
    )
    assert rows(actual) == [
        (datetime(2020, 3, 8, 1), 120, True),
        (datetime(2020, 3, 8, 2), -1, True),
    ]


def test_extracts_stem_service_and_period_from_file_name(spark):
    df = inline_table(spark, [("green_tripdata_2020-03.csv.gz",)], "name string")
    extractors = (file_names.file_stem, file_names.file_service, file_names.file_period)
    assert rows(df.select([extract("name") for extract in extractors])) == [
        ("green_tripdata_2020-03", "green", "2020-03")
    ]
