"""Generalized linear model with per-pickup-zone offsets, used by the duration and tip models.

MLlib fits a small set of dense features. Pickup zone is too high-cardinality and skewed to include,
so each zone's offset is its mean residual, shrunk toward zero for zones with few trips. Scoring
needs only column expressions and one join.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, expr, lit, zeroifnull

from cabstand.scratch import materialize


@dataclass(frozen=True)
class Family:
    """A generalized linear model family.

    ``mean`` is the inverse link function. ``information`` gives one trip's Fisher information about
    an offset at that mean. ``prior`` is the total information at which an offset is shrunk by half.
    """

    estimator: Callable[[], GeneralizedLinearRegression | LogisticRegression]
    mean: Callable[[Column], Column]
    information: Callable[[Column], Column]
    prior: float


# Unlike LinearRegression, this estimator avoids a second pass to compute a training summary.
LEAST_SQUARES = Family(
    estimator=lambda: GeneralizedLinearRegression(family="gaussian", regParam=1e-4),
    mean=lambda score: score,
    information=lambda mean: lit(1.0),
    prior=10.0,
)

LOGISTIC = Family(
    estimator=lambda: LogisticRegression(regParam=1e-3, tol=1e-4),
    mean=lambda score: 1 / (1 + exp(-score)),
    information=lambda mean: mean * (1 - mean),
    prior=5.0,
)


@dataclass(frozen=True)
class ZonedLinearModel:
    """A fitted model with ``weights`` keyed by SQL expression, an intercept and zone offsets."""

    family: Family
    weights: Mapping[str, float]
    intercept: float
    zone_offsets: DataFrame

    @classmethod
    def fit(
        cls, family: Family, trips: DataFrame, features: Sequence[str], label: str
    ) -> "ZonedLinearModel":
        """Fit a model to predict the SQL expression ``label``. Empty input gives zero weights."""
        weights = dict.fromkeys(features, 0.0)
        intercept = 0.0
        observed = expr(f"double({label})")
        if not trips.isEmpty():
            feature_vector = array_to_vector(array(*map(_numeric_feature, weights)))
            train_df = trips.select(
                feature_vector.alias("features"), observed.alias("label")
            )
            model = family.estimator().fit(train_df)
            weights = dict(zip(weights, map(float, model.coefficients), strict=True))
            intercept = model.intercept
        expected = col("expected")
        offset = F.sum(observed - expected) / (
            F.sum(family.information(expected)) + family.prior
        )
        offsets = (
            trips.withColumn(
                "expected", family.mean(_linear_predictor(weights, intercept))
            )
            .groupBy("pickup_location_id")
            .agg(offset.alias("zone_offset"))
        )
        return cls(family, weights, intercept, materialize(offsets))

    def predict(self, trips: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. Zones unseen in training get a zero offset."""
        score = _linear_predictor(self.weights, self.intercept) + zeroifnull(
            "zone_offset"
        )
        with_offsets = trips.join(self.zone_offsets, "pickup_location_id", "left")
        return with_offsets.select(
            *trips.columns, self.family.mean(score).alias(output_col)
        )


def _numeric_feature(feature: str) -> Column:
    return expr(f"coalesce(double({feature}), 0D)")


def _linear_predictor(weights: Mapping[str, float], intercept: float) -> Column:
    return sum(
        (_numeric_feature(feature) * weight for feature, weight in weights.items()),
        lit(intercept),
    )
