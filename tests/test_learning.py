"""Tests for the ML models: accuracy on held-out trips and absence of data leakage."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from cabstand.learning import anomalies, demand, duration, queries, tariff, tips
from cabstand.plans.expected_sql import WITH_TRIPS
from cabstand.sources.literals import inline_table
from tests.support.builders import make_fact_df, trip
from tests.support.results import rows, run_in_duckdb, values


def query_fact(statement: str, data_dir: str) -> list[tuple]:
    return run_in_duckdb(f"{WITH_TRIPS} {statement}", data_dir)[1]


def make_typical_trips(count: int, year: int = 2019) -> list[dict]:
    """Generate trips of about 2 miles at about 12 mph, with metered fares."""
    rng, trips = random.Random(year), []
    for day_offset in range(count):
        miles = round(rng.uniform(1.8, 2.2), 2)
        fare = round(3 + 3 * miles, 2)
        amounts = {
            "trip_distance": miles,
            "fare_amount": fare,
            "total_amount": fare + 2,
        }
        start = datetime(year, 5, 1, 10) + timedelta(days=day_offset)
        trips.append(trip(str(start), round(miles * rng.uniform(280, 320)), **amounts))
    return trips


def test_tariff_fit_matches_numpy_least_squares(spark, dataset):
    groups = defaultdict(list)
    metered_trips_sql = """
        SELECT service_type, year, 1, trip_distance::DOUBLE, seconds / 60, fare_amount::DOUBLE
        FROM fact
        WHERE rate_code_id = 1 AND trip_distance <= 100 AND fare_amount <= 500 AND seconds <= 10800
    """
    for service, year, *observation in query_fact(metered_trips_sql, dataset):
        groups[service, year].append(observation)
    expected = []
    for group, observations in groups.items():
        features = np.array(observations)[:, :3]
        fares = np.array(observations)[:, 3]
        coefficients, (rss,), *_ = np.linalg.lstsq(features, fares)
        fit = [*coefficients, np.sqrt(rss / len(fares))]
        expected.append(
            (*group, len(fares), *(pytest.approx(x, rel=1e-9) for x in fit))
        )
    assert rows(queries.fare_tariff_fit(spark, dataset)) == expected


def test_tariff_is_null_when_distance_and_duration_are_collinear(spark):
    trips = make_fact_df(
        spark, *(trip(seconds=60 + 180 * n, trip_distance=n / 10) for n in range(1, 9))
    )
    assert rows(tariff.fit_tariffs(trips)) == [
        ("yellow", 2020, 8, None, None, None, None)
    ]


def test_duration_model_is_robust_to_extreme_outliers(spark):
    outliers = [
        trip("2019-01-01 10:00:00", 86_000),
        trip("2019-01-02 10:00:00", trip_distance=9e4),
    ]
    model = duration.fit_duration_model(
        make_fact_df(spark, *make_typical_trips(50), *outliers)
    )
    predictions = duration.predict_durations(
        model, make_fact_df(spark, trip(trip_distance=2))
    )
    assert values(predictions, "predicted_minutes") == [pytest.approx(9.5, abs=0.5)]


def test_tip_label_uses_inclusive_20_percent_threshold_and_only_card_trips(spark):
    trips = make_fact_df(
        spark,
        trip(vendorid=1, fare_amount=1.8, tip_amount=0.36),
        trip(vendorid=2, fare_amount=1.81, tip_amount=0.36),
        trip(vendorid=4, payment_type=2),
    )
    assert rows(tips.label_tipped_trips(trips), "vendor_id", "generous") == [
        (1, True),
        (2, False),
    ]


def test_demand_forecast_does_not_leak_data_from_forecast_period(spark):
    start = date(2020, 12, 4)
    history = [(1, start - timedelta(days=lag), 70) for lag in range(1, 71)]
    holdout = [(1, start, 9000), (2, start, 5)]
    schema = "pickup_location_id bigint, pickup_date date, trips bigint"
    forecast = demand.forecast_pickups(
        inline_table(spark, history + holdout, schema), start
    )
    assert values(forecast, "forecast_trips") == pytest.approx([70] * 28, rel=0.02)


def test_zone_clustering_has_low_inertia_and_assigns_nearest_centroid(
    spark, large_sample
):
    zones, weights, labels, distances = np.array(
        rows(queries.zone_demand_clusters(spark, large_sample))
    ).T
    counts = np.zeros((len(zones), 24))
    hourly_sql = "SELECT pickup_location_id, hour(pickup_datetime), count(*) FROM fact GROUP BY ALL"
    for zone, hour, trip_count in query_fact(hourly_sql, large_sample):
        counts[zones == zone, hour] = trip_count
    profiles = counts / weights[:, None]
    centroids = np.array(
        [counts[labels == n].sum(0) / weights[labels == n].sum() for n in range(4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    global_mean_distances = np.linalg.norm(
        profiles - counts.sum(0) / weights.sum(), axis=1
    )

    assert (counts.sum(1) == weights).all()
    assert distances == pytest.approx(
        centroid_distances[range(len(zones)), labels.astype(int)]
    )
    assert distances == pytest.approx(centroid_distances.min(1))
    assert weights @ distances**2 <= 0.6 * weights @ global_mean_distances**2


def test_injected_anomalies_are_flagged_with_main_signal(spark):
    baseline = {"trip_distance": 2, "fare_amount": 9}
    outliers = [
        trip("2020-01-01 10:00:00", 30_000, **baseline, total_amount=11),
        trip("2020-01-02 10:00:00", trip_distance=2, fare_amount=90, total_amount=92),
        trip("2020-01-03 10:00:00", **baseline, total_amount=70),
    ]
    scores = anomalies.score_anomalies(
        make_fact_df(spark, *make_typical_trips(60), *outliers)
    )
    assert rows(scores.filter("is_anomaly"), "day(pickup_datetime)", "main_signal") == [
        (1, "speed"),
        (2, "fare_for_meter"),
        (3, "other_charges"),
    ]


def test_detects_detour_on_route_with_only_three_trips(spark):
    rare_route_trips = [
        trip(f"2020-02-0{day} 10:00:00", dolocationid=77, trip_distance=miles)
        for day, miles in enumerate((6, 6.2, 40), 1)
    ]
    scores = anomalies.score_anomalies(
        make_fact_df(spark, *make_typical_trips(60), *rare_route_trips)
    )
    actual = rows(
        scores.filter("dropoff_location_id = 77"),
        "pickup_datetime",
        "distance_for_route",
    )
    first, second, detour = (deviation for _, deviation in actual)
    assert max(abs(first), abs(second)) < 2 and detour > 4


def test_roc_auc_distinguishes_nearly_equal_scores(spark):
    rng = np.random.default_rng(0)
    is_generous = rng.random(2000) < 0.3
    scores = 0.5 + (rng.integers(300, size=2000) + 60 * is_generous) * 1e-9
    data = zip(is_generous.tolist(), scores.tolist())
    predictions = inline_table(spark, data, "generous boolean, probability double")
    expected = (
        np.sign(scores[is_generous, None] - scores[~is_generous]).mean() + 1
    ) / 2
    assert tips.compute_roc_auc(predictions).first().auc == pytest.approx(
        expected, abs=1e-12
    )


def test_all_trips_have_finite_scores_and_anomaly_rate_is_low(spark, dataset):
    scored = rows(
        queries.trip_anomaly_scores(spark, dataset), "anomaly_score", "is_anomaly"
    )
    scores, flagged = np.array(scored, dtype=float).T
    assert [(len(scores),)] == query_fact("SELECT count(*) FROM fact", dataset)
    assert np.isfinite(scores).all()
    assert 0 < flagged.mean() < 0.05
