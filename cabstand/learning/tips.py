"""Predict which card-paid trips receive a generous tip (at least 20% of the fare)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from cabstand.functions.amounts import exact
from cabstand.functions.codes import CARD_PAYMENT
from cabstand.learning.linear import LOGISTIC, ZonedLinearModel
from cabstand.operators.running import with_exclusive_running_total
from cabstand.plans.fact import TRIP_KEY

# To avoid target leakage, features must not use the tip or the total, which includes it.
_FEATURES = (
    "ln(least(double(fare_amount), 500))",
    "ln(least(double(trip_distance), 100))",
    "rate_code_id IN (2, 3)",
    "service_type = 'green'",
    "vendor_id = 1",
    "vendor_id = 2",
    "weekday(pickup_datetime) >= 5",
    "hour(pickup_datetime) < 6",
    "hour(pickup_datetime) >= 17",
)


def label_tipped_trips(fact: DataFrame) -> DataFrame:
    """Keep trips with a recorded tip and label tips of at least 20% of the fare ``generous``."""
    has_recorded_tip = f"payment_type_id = {CARD_PAYMENT} AND fare_amount > 0 AND tip_amount IS NOT NULL"
    is_generous = exact("tip_amount") * 5 >= exact("fare_amount")
    return fact.filter(has_recorded_tip).withColumn("generous", is_generous)


def fit_tip_model(labeled_trips: DataFrame) -> ZonedLinearModel:
    """Fit a logistic regression to the output of :func:`label_tipped_trips`."""
    return ZonedLinearModel.fit(LOGISTIC, labeled_trips, _FEATURES, "generous")


def predict_tips(model: ZonedLinearModel, labeled_trips: DataFrame) -> DataFrame:
    """Return the key, ``generous`` label and predicted ``probability`` for each trip."""
    return model.predict(labeled_trips, "probability").select(
        *TRIP_KEY, "generous", "probability"
    )


def compute_roc_auc(predictions: DataFrame) -> DataFrame:
    """Compute ``auc``, the probability that a positive outranks a negative, counting ties as half.

    Scores are ranked exactly, using range partitioning to distribute the work across tasks.
    """
    counts_by_score = predictions.groupBy("probability").agg(
        count_if("generous").alias("generous"),
        count_if(~col("generous")).alias("others"),
    )
    ranked = with_exclusive_running_total(
        counts_by_score, [], [col("probability")], "others"
    )
    return ranked.withColumn(
        "others_below", expr("total_before + others / 2")
    ).selectExpr(
        "coalesce(sum(generous + others), 0) AS trips",
        "coalesce(sum(generous), 0) AS generous_trips",
        "try_divide(sum(generous * others_below), double(sum(generous)) * sum(others)) AS auc",
    )
