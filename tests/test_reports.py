"""Tests for reports with no SQL equivalent, using brute-force results or error bounds."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import median_low

import pytest

from cabstand.plans.expected_sql import KEY, WITH_TRIPS
from cabstand.reports import expected_sql, queries, trends
from tests.support import brute_force
from tests.support.builders import make_fact_df, trip
from tests.support.results import rows, run_in_duckdb
from tests.support.shuffles import get_shuffle_row_counts

ROUTE_COLUMNS = "pickup_location_id, dropoff_location_id"


def select_from_fact(columns: str, data_dir: str) -> list[tuple]:
    return run_in_duckdb(f"{WITH_TRIPS} SELECT {columns} FROM fact", data_dir)[1]


def test_zone_flow_rank_matches_reference_pagerank(spark, dataset):
    route_counts = Counter(select_from_fact(ROUTE_COLUMNS, dataset))
    expected = brute_force.pagerank(
        [(*route, count) for route, count in route_counts.items()]
    )
    assert dict(rows(queries.zone_flow_rank(spark, dataset))) == pytest.approx(
        expected, rel=1e-7
    )


def test_travel_times_are_shortest_paths_over_median_durations(spark, dataset):
    durations = defaultdict(list)
    for *route, minutes in select_from_fact(f"{ROUTE_COLUMNS}, trip_duration", dataset):
        durations[tuple(route)].append(minutes)
    edges = {
        route: median_low(times)
        for route, times in durations.items()
        if route[0] != route[1]
    }
    paths = brute_force.shortest_paths(
        [(*route, minutes) for route, minutes in edges.items()]
    )
    expected = [(*path, edges.get(path[:2])) for path in paths]
    assert rows(queries.zone_travel_times(spark, dataset)) == expected


def test_approx_distinct_trips_is_within_two_percent(spark, large_sample):
    _, exact_counts = run_in_duckdb(expected_sql.EXACT_DISTINCT_TRIPS, large_sample)
    expected = [
        (*file, pytest.approx(count, rel=0.02, abs=1)) for *file, count in exact_counts
    ]
    assert rows(queries.approx_distinct_trips(spark, large_sample)) == expected


def test_approx_fare_quantiles_are_within_rank_error_bound(spark, large_sample):
    _, zone_fares = run_in_duckdb(expected_sql.SORTED_FARES_PER_ZONE, large_sample)
    estimates = rows(queries.approx_fare_quantiles(spark, large_sample))
    for (*zone, fares), estimate in zip(zone_fares, estimates, strict=True):
        n = len(fares)
        assert estimate[:3] == (*zone, n)
        for q, estimated_fare in zip((0.5, 0.9, 0.99), estimate[3:], strict=True):
            ranks = [
                rank for rank, fare in enumerate(fares, 1) if fare == estimated_fare
            ]
            assert min(abs(rank - q * n) for rank in ranks) <= 0.001 * n + 1


def test_stratified_sample_contains_five_percent_per_service_and_month(spark, dataset):
    trips = select_from_fact(
        f"{KEY}, service_type, trip_distance::DOUBLE, total_amount::DOUBLE", dataset
    )
    sample = rows(queries.stratified_trip_sample(spark, dataset))

    def count_by_stratum(trip_rows: list[tuple]) -> Counter:
        return Counter(
            (service, f"{pickup:%Y-%m}") for _, pickup, *_, service, _, _ in trip_rows
        )

    assert len(set(sample)) == len(sample)
    assert set(sample) <= set(trips)
    assert count_by_stratum(sample) == {
        s: max(1, math.floor(n / 20 + 0.5)) for s, n in count_by_stratum(trips).items()
    }


def test_peak_concurrency_spans_midnight_and_treats_dropoff_as_exclusive(spark):
    trips = make_fact_df(
        spark,
        trip("2020-12-31 10:00:00"),
        trip("2020-12-31 10:10:00"),
        trip("2020-12-31 23:50:00"),
        trip("2020-12-31 23:55:00"),
    )
    assert rows(trends.peak_concurrency(trips).drop("service_type")) == [
        (date(2020, 12, 31), 2, datetime(2020, 12, 31, 23, 55)),
        (date(2021, 1, 1), 1, datetime(2021, 1, 1)),
    ]


def test_peak_concurrency_final_shuffle_has_at_most_one_row_per_time_bucket(spark):
    pickups = [datetime(2020, 3, 5) + timedelta(seconds=7 * i) for i in range(3000)]
    peaks = trends.peak_concurrency(
        make_fact_df(spark, *(trip(str(ts), 7000) for ts in pickups))
    )
    assert rows(peaks) == [("yellow", date(2020, 3, 5), 1000, pickups[999])]
    assert get_shuffle_row_counts(peaks)[-1] <= 24 * 6


def test_revenue_growth_is_null_when_comparison_month_is_missing(spark):
    totals = {"2019-01": 10, "2019-12": 20, "2020-01": 30, "2020-03": 40}
    trips = make_fact_df(
        spark, *(trip(f"{m}-01 08:00:00", total_amount=t) for m, t in totals.items())
    )
    assert rows(trends.revenue_growth(trips).drop("service_type", "year", "month")) == [
        (10, 10, None, None),
        (20, 30, None, None),
        (30, 30, 1.5, 3),
        (40, 70, None, None),
    ]
