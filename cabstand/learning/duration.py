"""Predict trip duration from trip distance and features available at pickup."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx

from cabstand.functions.times import duration_seconds_sql
from cabstand.learning.linear import LEAST_SQUARES, ZonedLinearModel
from cabstand.plans.fact import TRIP_KEY
from cabstand.plans.staging import MAX_TRIP_MINUTES

_MILES = "least(greatest(double(trip_distance), 0.05), 200)"
_MINUTES = f"({duration_seconds_sql()} / 60)"
_DAY_ANGLE = "(hour(pickup_datetime) + minute(pickup_datetime) / 60) * pi() / 12"

_FEATURES = (
    f"ln({_MILES})",
    f"pow(ln({_MILES}), 2)",
    "service_type = 'green'",
    "weekday(pickup_datetime) >= 5",
    *(
        f"{trig_fn}({harmonic} * {_DAY_ANGLE})"
        for trig_fn in ("sin", "cos")
        for harmonic in (1, 2, 3)
    ),
)

# Outliers (meters left running, implausible distances) would distort a least-squares fit, so they
# are excluded from training but still scored.
_PLAUSIBLE_TRIP_FILTER = (
    f"{_MINUTES} <= 240 AND double(trip_distance) / {_MINUTES} * 60 BETWEEN 1 AND 90"
)


def fit_duration_model(trips: DataFrame) -> ZonedLinearModel:
    """Fit a regression on log minutes, so time-of-day and zone effects are multiplicative."""
    return ZonedLinearModel.fit(
        LEAST_SQUARES,
        trips.filter(_PLAUSIBLE_TRIP_FILTER),
        _FEATURES,
        f"ln({_MINUTES})",
    )


def predict_durations(model: ZonedLinearModel, trips: DataFrame) -> DataFrame:
    """Return the key, ``trip_duration`` and ``predicted_minutes`` for each trip."""
    # The fact table truncates durations to whole minutes, lowering them by 0.5 on average.
    minutes = f"least(greatest(exp(log_minutes) - 0.5, 1), {MAX_TRIP_MINUTES})"
    scored = model.predict(trips, "log_minutes")
    return scored.selectExpr(
        *TRIP_KEY, "trip_duration", f"{minutes} AS predicted_minutes"
    )


def duration_errors(predictions: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute the median absolute error of the model and of a training-median baseline."""
    (median_duration,) = train_df.agg(percentile_approx("trip_duration", 0.5)).first()

    def median_absolute_error(prediction: Column) -> Column:
        return percentile_approx(
            F.abs(prediction.cast("double") - col("trip_duration")), 0.5
        )

    return predictions.agg(
        count("*").alias("trips"),
        median_absolute_error(col("predicted_minutes")).alias("model_error"),
        median_absolute_error(lit(median_duration)).alias("baseline_error"),
    )
