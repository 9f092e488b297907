"""Detect anomalous trips by scoring their deviation from comparable trips."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from cabstand.functions.times import duration_seconds_sql
from cabstand.operators.ranks import (
    LOWER_QUARTILE,
    MEDIAN,
    UPPER_QUARTILE,
    exact_quantiles,
)
from cabstand.plans.fact import TRIP_KEY
from cabstand.scratch import materialize

ANOMALY_INPUTS = (
    "service_type",
    "total_amount",
    "fare_amount",
    "trip_distance",
    "tip_amount",
    "rate_code_id",
    "payment_type_id",
    "tolls_amount",
)

_STANDARD_NORMAL_IQR = 1.349

# Prior weight, in trips, of a signal's pooled spread when estimating a group's spread.
_SPREAD_PRIOR_TRIPS = 8


@dataclass(frozen=True)
class _Signal:
    """A SQL ``value`` compared within groups keyed by ``peers``, with a floor on its spread."""

    value: str
    peers: str
    least_spread: float


_SIGNALS = {
    "distance_for_route": _Signal(
        "ln(1 + miles)", "pickup_location_id, dropoff_location_id", 0.1
    ),
    "speed": _Signal(
        "ln(miles / minutes)", "least(floor(ln(1 + miles) * 2), 6), hour DIV 4", 0.1
    ),
    "fare_for_meter": _Signal(
        "ln((1 + fare) / (1 + miles + minutes / 6))", "rate_code_id, miles < 2", 0.1
    ),
    "tip_for_fare": _Signal("tip / (1 + fare)", "payment_type_id", 0.1),
    "other_charges": _Signal("total - fare - tip - tolls", "service_type", 1.0),
}


def score_anomalies(fact: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Return each trip's robust z-scores on five signals, anomaly score and dominant signal.

    Peer group baselines use the median and quartiles, which are robust to outliers. Smaller groups
    are shrunk more toward the global baseline, and a trip with no peers is compared against all
    trips. The anomaly score is the Euclidean norm of the z-scores. Trips scoring at or above
    ``threshold`` are flagged.
    """
    trips = materialize(_compute_signals(fact))
    baselines = materialize(_compute_peer_baselines(trips))
    for index, name in enumerate(_SIGNALS):
        signal_baselines = baselines.filter(col("signal") == index).drop("signal")
        columns = [f"{name}_{suffix}" for suffix in ("peers", "median", "spread")]
        trips = trips.join(signal_baselines.toDF(*columns), f"{name}_peers", "left")
    z_scores = [
        f"coalesce(({s} - {s}_median) / {s}_spread, 0) AS {s}" for s in _SIGNALS
    ]
    score = f"sqrt({' + '.join(f'{name} * {name}' for name in _SIGNALS)})"
    max_abs_z_score = f"greatest({', '.join(f'abs({name})' for name in _SIGNALS)})"
    when_clauses = " ".join(f"WHEN abs({name}) THEN '{name}'" for name in _SIGNALS)
    return trips.selectExpr(*TRIP_KEY, "service_type", *z_scores).selectExpr(
        *TRIP_KEY,
        "service_type",
        f"{score} AS anomaly_score",
        f"{score} >= {threshold} AS is_anomaly",
        f"CASE {max_abs_z_score} {when_clauses} END AS main_signal",
        *_SIGNALS,
    )


def _compute_signals(fact: DataFrame) -> DataFrame:
    """Compute peer group keys and signals, rounded to two decimals to keep histograms small."""
    inputs = fact.selectExpr(
        "*",
        "double(trip_distance) AS miles",
        f"{duration_seconds_sql()} / 60 AS minutes",
        "hour(pickup_datetime) AS hour",
        *(
            f"coalesce(double({charge}_amount), 0) AS {charge}"
            for charge in ("fare", "tip", "tolls")
        ),
        "double(total_amount) AS total",
    )
    return inputs.selectExpr(
        *TRIP_KEY,
        "service_type",
        *(f"rint(({s.value}) * 100) / 100 AS {name}" for name, s in _SIGNALS.items()),
        *(f"xxhash64({s.peers}) AS {name}_peers" for name, s in _SIGNALS.items()),
    )


def _compute_peer_baselines(signals: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"{index}, {name}_peers, {name}" for index, name in enumerate(_SIGNALS)
    )
    unpivoted = signals.selectExpr(
        f"stack({len(_SIGNALS)}, {stack_args}) AS (signal, peers, value)"
    )
    quantiles = {"lower": LOWER_QUARTILE, "median": MEDIAN, "upper": UPPER_QUARTILE}
    group_stats = exact_quantiles(
        unpivoted, ["peers", "signal"], "value", quantiles
    ).selectExpr(
        "*",
        f"(upper - lower) / {_STANDARD_NORMAL_IQR} AS own_spread",
        # With three or fewer values, the quartiles are the min and max, so outliers determine them.
        "greatest(row_count - 3, 0) AS spread_trips",
        f"array({', '.join(f'{s.least_spread}D' for s in _SIGNALS.values())})[signal] AS least",
    )
    return _shrink_group_stats(materialize(group_stats))


def _shrink_group_stats(group_stats: DataFrame) -> DataFrame:
    """Shrink each group's median and spread toward the signal's global estimates.

    The global centre has a prior weight of ``pull`` trips, the ratio of within-group to
    between-group variance. The spread is scaled down because each trip contributes to its own
    group's median, which reduces its expected residual.
    """
    pooled_spread = "greatest(try_divide(sum(spread_trips * own_spread), sum(spread_trips)), max(least))"
    centre = "sum(row_count * median) / sum(row_count)"
    between_variance = (
        f"sum(row_count * median * median) / sum(row_count) - pow({centre}, 2)"
    )
    global_stats = group_stats.groupBy("signal").agg(
        expr(pooled_spread).alias("usual_spread"),
        expr(centre).alias("centre"),
        expr(
            f"pow({pooled_spread}, 2) / greatest({between_variance}, pow(max(least), 2))"
        ).alias("pull"),
    )
    spread = (
        f"(spread_trips * own_spread + {_SPREAD_PRIOR_TRIPS} * usual_spread)"
        f" / (spread_trips + {_SPREAD_PRIOR_TRIPS})"
    )
    return group_stats.join(broadcast(global_stats), "signal").selectExpr(
        "signal",
        "peers",
        "(row_count * median + pull * centre) / (row_count + pull) AS median",
        f"greatest({spread}, least) * sqrt(1 - 1 / (row_count + pull)) AS spread",
    )
