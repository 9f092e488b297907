"""Tests for the staging, fact and mart models against hand-computed results."""

import pytest

from cabstand.plans import marts, staging
from cabstand.plans.fact import DEDUP_ORDER, TRIP_KEY, distinct_trips
from cabstand.plans.inputs import read_valid_records
from cabstand.plans.sql import run_sql, build_trip_models
from cabstand.plans.staging import Years
from cabstand.services import YELLOW
from tests.support.builders import make_fact_df, raw, records, trip
from tests.support.results import rows, values


def test_valid_trip_duration_is_between_one_minute_and_one_day(spark):
    trips = (trip(seconds=seconds) for seconds in (-30, 0, 59, 60, 86_459, 86_460))
    assert values(make_fact_df(spark, *trips), "trip_duration") == [1, 1440]


def test_staging_year_range_is_configurable(spark):
    yellow = raw(
        spark, *(trip(f"{year}-12-31 23:59:59") for year in range(2018, 2023))
    )[YELLOW]
    staged = staging.stage(yellow, YELLOW, Years(2020, 2021))
    assert values(staged, "year(pickup_datetime)") == [2020, 2021]
    with pytest.raises(ValueError):
        Years(2021, 2020)


def test_rejected_records_list_all_failed_rules(spark):
    df = records(spark, trip(), trip(None), trip(trip_distance=0, dolocationid=None))
    reasons = values(staging.rejected_records(df), "reasons")
    assert reasons == ["distance,dropoff_location", "duration,year"]


def test_only_yellow_trips_get_constant_trip_type_and_ehail_fee(spark):
    df = records(spark, trip(), trip(service="green", trip_type=None))
    assert rows(staging.trips_union(df), "service_type", "trip_type", "ehail_fee") == [
        ("green", None, None),
        ("yellow", 1, 0),
    ]


def test_deduplication_keeps_same_record_regardless_of_input_order(spark):
    duplicates = [
        trip(vendorid=None, total_amount=1),
        trip(vendorid=None, service="green", total_amount=30, fare_amount=1),
        trip(vendorid=None, service="green", tip_amount=None, extra=0),
        trip(vendorid=None, service="green", tip_amount=5, extra=3),
    ]
    fact_df = make_fact_df(spark, *duplicates)
    assert rows(fact_df, "service_type", "fare_amount", "extra") == [("green", 10, 3)]
    assert rows(fact_df) == rows(
        make_fact_df(spark, *reversed(duplicates), *duplicates)
    )


def test_projected_fact_matches_full_fact(spark, dataset):
    valid_df = read_valid_records(spark, dataset)
    full_df = distinct_trips(valid_df, *DEDUP_ORDER)
    for column in ("service_type", "total_amount", "tip_amount", "payment_type_id"):
        projected_df = distinct_trips(valid_df, column)
        assert rows(projected_df, *TRIP_KEY, column) == rows(full_df, *TRIP_KEY, column)


def test_monthly_mart_rounds_exact_means_half_up(spark):
    trips = make_fact_df(
        spark,
        trip(seconds=119, fare_amount=1.00, trip_distance=0.1, tip_amount=None),
        trip(
            seconds=120,
            fare_amount=1.01,
            trip_distance=0.2,
            tip_amount=None,
            passenger_count=3,
        ),
    )
    assert rows(marts.build_monthly_revenue(trips)) == [
        (2020, 3, "yellow", 2, 4, 0.15, 0.3, 1.5, 2.01, None, 24.0, 1.01, 12.0)
    ]


def test_parameter_binding_prevents_sql_injection(spark):
    models = build_trip_models(raw(spark, trip(), trip(vendorid=2)))
    statement = "SELECT vendor_id FROM fact_trips WHERE vendor_name(vendor_id) = :name"
    assert rows(run_sql(spark, statement, models, name="VeriFone Inc.")) == [(2,)]
    assert rows(run_sql(spark, statement, models, name="' OR '' = '")) == []
