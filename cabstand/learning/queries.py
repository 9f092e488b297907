"""Queries that train and evaluate the models on a dataset folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cabstand.functions.times import within_years_sql
from cabstand.learning import anomalies, demand, duration, tariff, tips
from cabstand.plans.inputs import read_trips
from cabstand.plans.staging import DEFAULT_YEARS
from cabstand.scratch import materialize

_FORECAST_START = date(2020, 12, 4)
_TARIFF_COLUMNS = ("service_type", "fare_amount", "trip_distance", "rate_code_id")


def fare_tariff_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the effective tariff per service and year."""
    return tariff.fit_tariffs(read_trips(spark, folder, *_TARIFF_COLUMNS))


def trip_duration_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the duration model's error on the held-out year with a constant baseline."""
    return duration.duration_errors(*_predict_durations(spark, folder))


def tip_model_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the tip model's ROC AUC on the held-out year."""
    return tips.compute_roc_auc(_predict_tips(spark, folder))


def zone_demand_errors(
    spark: SparkSession, folder: str, start: date = _FORECAST_START
) -> DataFrame:
    """Compare the demand forecast's error with a baseline that repeats the last observed week."""
    return demand.forecast_errors(_forecast(spark, folder, start))


def zone_demand_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly demand profile."""
    return demand.cluster_zones(read_trips(spark, folder))


def trip_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every trip for meter faults or fraud that rule-based checks miss."""
    return anomalies.score_anomalies(
        read_trips(spark, folder, *anomalies.ANOMALY_INPUTS)
    )


def _split_train_test(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    materialized = materialize(trips)
    holdout_filter = within_years_sql(
        "pickup_datetime", DEFAULT_YEARS.end, DEFAULT_YEARS.end
    )
    return materialized.filter(f"NOT {holdout_filter}"), materialized.filter(
        holdout_filter
    )


def _predict_durations(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    trips = read_trips(spark, folder, "service_type", "trip_distance")
    train_df, test_df = _split_train_test(trips)
    return (
        duration.predict_durations(duration.fit_duration_model(train_df), test_df),
        train_df,
    )


def _predict_tips(spark: SparkSession, folder: str) -> DataFrame:
    trips = read_trips(spark, folder, *_TARIFF_COLUMNS, "tip_amount", "payment_type_id")
    train_df, test_df = _split_train_test(tips.label_tipped_trips(trips))
    return tips.predict_tips(tips.fit_tip_model(train_df), test_df)


def _forecast(spark: SparkSession, folder: str, start: date) -> DataFrame:
    daily = materialize(demand.daily_pickups(read_trips(spark, folder)))
    return demand.forecast_pickups(daily, start)
