"""Estimate the base fare, per-mile rate and per-minute rate from observed fares."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, hour, year

from cabstand.functions.codes import STANDARD_RATE
from cabstand.functions.times import day_of, duration_seconds_sql

_STANDARD_TRIP_FILTER = (
    f"rate_code_id = {STANDARD_RATE} AND trip_distance <= 100 AND fare_amount <= 500"
    f" AND {duration_seconds_sql()} <= 180 * 60"
)

# Regression variables as integers: distance in hundredths of a mile, time in seconds, fare in cents.
_VARIABLES = {
    "d": "bigint(rint(trip_distance * 100))",
    "t": duration_seconds_sql(),
    "f": "bigint(rint(fare_amount * 100))",
}

# A determinant below this fraction of its upper bound is treated as rounding error.
_SINGULARITY_TOLERANCE = 1e-14


def fit_tariffs(fact: DataFrame) -> DataFrame:
    """Fit a least-squares tariff to standard-rate trips per service and year, with its ``rmse``.

    Sums of products for all fits are computed in one pass. They are summed and centred with exact
    integer arithmetic, so singular systems are detected and return nulls. Hourly partial sums fit
    in 64 bits, so slower decimal arithmetic is only needed to roll them up.
    """
    pairs = list(combinations_with_replacement(_VARIABLES, 2))
    terms = {
        **{name: name for name in _VARIABLES},
        **{a + b: f"{a} * {b}" for a, b in pairs},
    }
    hourly_aggs = [expr(f"sum({term}) AS {name}") for name, term in terms.items()]
    yearly_aggs = [
        expr(f"sum(CAST({name} AS decimal(28))) AS {name}") for name in terms
    ]
    base_cols = ("service_type", "year", "trips")
    return (
        fact.filter(_STANDARD_TRIP_FILTER)
        .withColumns({name: expr(value) for name, value in _VARIABLES.items()})
        .groupBy("service_type", day_of().alias("day"), hour("pickup_datetime"))
        .agg(count("*").alias("trips"), *hourly_aggs)
        .groupBy("service_type", year("day").alias("year"))
        .agg(F.sum("trips").alias("trips"), *yearly_aggs)
        .selectExpr(
            *base_cols,
            *(f"double({name}) / trips AS mean_{name}" for name in _VARIABLES),
            *(f"double(trips * {a}{b} - {a} * {b}) AS {a}{b}" for a, b in pairs),
        )
        .selectExpr("*", "dd * tt - dt * dt AS size")
        .selectExpr(
            "*",
            f"IF(size > {_SINGULARITY_TOLERANCE} * dd * tt, size, NULL) AS determinant",
        )
        .selectExpr(
            "*",
            "(df * tt - tf * dt) / determinant AS per_d",
            "(tf * dd - df * dt) / determinant AS per_t",
        )
        .selectExpr(
            *base_cols,
            "(mean_f - per_d * mean_d - per_t * mean_t) / 100 AS base_fare",
            "per_d AS per_mile",
            "per_t * 60 / 100 AS per_minute",
            "sqrt(abs(ff - per_d * df - per_t * tf)) / trips / 100 AS rmse",
        )
    )
