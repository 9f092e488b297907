"""Tests that data quality checks fail on invalid data and audits detect injected issues."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cabstand.plans.sql import build_lookup_models, build_trip_models
from cabstand.quality import checks, duplicates, expected_sql, queries
from cabstand.quality.suite import QualityError, raise_on_errors, run_checks
from cabstand.scratch import materialize
from cabstand.services import SERVICES
from cabstand.sources.literals import inline_table
from cabstand.sources.lookups import LOOKUP_SCHEMAS
from tests.support.awkward import TRIPS
from tests.support.builders import make_fact_df, raw, make_raw_table, records, trip
from tests.support.results import assert_matches_sql, rows
from tests.support.shuffles import get_shuffle_bytes


@pytest.fixture(scope="module")
def models(spark) -> dict[str, DataFrame]:
    """Build a single-trip star schema that passes every data quality check."""
    zones = [(10, "North", "Hill", "Boro"), (20, "South", "Bay", "Boro")]
    models_by_name = build_trip_models(raw(spark, trip()))
    models_by_name |= build_lookup_models(
        models_by_name["fact_trips"],
        inline_table(spark, zones, LOOKUP_SCHEMAS["zone_lookup"]),
        inline_table(spark, [(1, "Card")], LOOKUP_SCHEMAS["payment_lookup"]),
    )
    return {name: materialize(model) for name, model in models_by_name.items()}


def failures(report: DataFrame) -> list[tuple]:
    return rows(report.filter("status <> 'pass'"))


def test_unknown_zone_warns_without_raising(models):
    unknown_zone_df = models["fact_trips"].withColumn("dropoff_location_id", lit(999))
    report = materialize(run_checks(models | {"fact_trips": unknown_zone_df}))
    assert report.count() == 37
    assert failures(report) == [
        ("fact_trips", "dropoff_location_id", "relationships", 1, "warn")
    ]
    raise_on_errors(report)


def test_each_check_type_fails_on_invalid_fact_rows(models):
    valid_df = models["fact_trips"]
    overrides = {
        "vendor_id": None,
        "service_type": "blue",
        "fare_amount": -1,
        "trip_duration": 0,
    }
    invalid_df = valid_df.withColumns(
        {name: lit(value) for name, value in overrides.items()}
    )

    report = materialize(
        run_checks(models | {"fact_trips": invalid_df.union(invalid_df)})
    )

    assert failures(report) == [
        ("fact_trips", "", "duration", 1, "error"),
        ("fact_trips", "", "measures", 2, "error"),
        ("fact_trips", "service_type", "accepted_values", 1, "error"),
        ("fact_trips", "trip_id", "unique", 1, "error"),
        ("fact_trips", "vendor_id", "not_null", 2, "error"),
        ("mart_month_revenue", "", "mart_matches_fact", 1, "error"),
    ]
    with pytest.raises(QualityError, match="unique on fact_trips trip_id: 1"):
        raise_on_errors(report)


def test_mart_to_fact_reconciliation_is_one_directional(spark, models):
    april_fact_df = make_fact_df(spark, trip("2020-04-01 08:00:00"))
    mismatches = checks.find_mart_fact_mismatches(
        models["mart_month_revenue"], april_fact_df
    )
    assert rows(mismatches) == [(2020, 3, "yellow", 1, 0, 1)]


def test_near_duplicates_on_high_volume_route_match_pairwise_comparison(
    spark, tmp_path
):
    rng = random.Random(8)
    start = datetime(2020, 3, 5, 23, 30)
    trips = [
        trip(
            str(start + timedelta(seconds=rng.randrange(3600))),
            seconds=rng.randrange(600, 660),
            service=rng.choice(["yellow", "green"]),
            vendorid=rng.choice([None, None, None, 1]),
        )
        for _ in range(1500)
    ]
    for service in SERVICES:
        pq.write_table(
            make_raw_table(service, trips), tmp_path / f"{service.name}_trips.parquet"
        )

    groups = queries.near_duplicate_trips(spark, str(tmp_path))

    assert_matches_sql(groups, expected_sql.NEAR_DUPLICATE_TRIPS, str(tmp_path))
    assert not groups.filter("group_size > 10").isEmpty()


def test_schema_report_counts_columns_and_rows(spark, awkward):
    green, yellow = sorted(queries.raw_schema_report(spark, awkward).collect())
    assert (green.column_count, yellow.column_count) == (21, 20)
    assert green.row_count + yellow.row_count == len(TRIPS)
    assert "lpep_pickup_datetime TIMESTAMP_NTZ" in green.definition


def test_schema_report_and_column_profile_reflect_physical_schema(spark, tmp_path):
    yellow, green = (make_raw_table(service, TRIPS) for service in SERVICES)
    pq.write_table(yellow.select(range(17)), tmp_path / "yellow_trips.parquet")
    pq.write_table(
        green.append_column("note", green[0]), tmp_path / "green_trips.parquet"
    )
    report = queries.raw_schema_report(spark, str(tmp_path))
    assert [row.column_count for row in sorted(report.collect())] == [22, 17]
    assert queries.raw_column_profile(spark, str(tmp_path)).count() == 22 + 17


def test_compare_merge_keys_shuffles_only_candidate_duplicates(spark):
    unique_trips = [trip(seconds=seconds) for seconds in range(3000)]
    duplicate_trips = [
        trip(file="2020-04"),
        trip(file="2020-05", fare_amount=11, total_amount=13),
    ]
    report = duplicates.compare_merge_keys(
        records(spark, *unique_trips, *duplicate_trips)
    )
    assert rows(report) == [
        ("yellow", "priced", 3001, 1, 36013.0),
        ("yellow", "trip", 3000, 2, 36000.0),
    ]
    assert sum(get_shuffle_bytes(report)) < 50 * len(unique_trips)


def test_distinct_records_with_colliding_concatenated_keys_count_as_skipped(spark):
    timestamp = datetime(2020, 3, 9)
    colliding_df = records(
        spark,
        trip(None, pickup_datetime=timestamp),
        trip(None, dropoff_datetime=timestamp, file="2020-04"),
        trip(pulocationid=1, dolocationid=23),
        trip(pulocationid=12, dolocationid=3, file="2020-04"),
        trip(seconds=60, dolocationid=1, fare_amount=23),
        trip(seconds=60, dolocationid=12, fare_amount=3, file="2020-04"),
    )
    assert rows(duplicates.compare_merge_keys(colliding_df)) == [
        ("yellow", "priced", 3, 3, 36.0),
        ("yellow", "trip", 4, 2, 48.0),
    ]
