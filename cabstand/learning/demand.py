"""Forecast daily pickups per zone and cluster zones by hourly demand profile."""

from datetime import date, timedelta
from itertools import combinations
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    datediff,
    expr,
    floor,
    hour,
    lit,
    map_from_entries,
    struct,
    zeroifnull,
)

from cabstand.functions.times import day_of
from cabstand.operators.kmeans import weighted_kmeans
from cabstand.sources.literals import explode_date_range

_ZONE_DAY = ["pickup_location_id", "pickup_date"]
_WEEKDAYS = range(7)

_TREND_WEEKS = 8
_TREND_DAMPING = 0.9
_HALF_LIFE_DAYS = 180
# Trip count at which a zone's weekly seasonality has the same weight as the citywide prior.
_SEASONALITY_PRIOR_TRIPS = 500


def daily_pickups(fact: DataFrame) -> DataFrame:
    """Count ``trips`` per zone and day, omitting days with no pickups."""
    by_zone_day = fact.groupBy("pickup_location_id", day_of().alias("pickup_date"))
    return by_zone_day.agg(count("*").alias("trips"))


def forecast_pickups(daily: DataFrame, start: date, weeks: int = 4) -> DataFrame:
    """Forecast daily pickups for each known zone from ``start``, training only on earlier dates.

    Daily counts for a single zone are noisy, so estimates are pooled across zones. The forecast is
    the projected citywide weekly total, times the zone's share, times the zone's day-of-week share.
    Returns ``forecast_trips``, ``actual_trips`` and ``baseline_trips``, a seasonal naive forecast
    from the same weekday of the last observed week. ``daily`` is scanned multiple times.
    """
    history = daily.filter(col("pickup_date") < start).withColumns(
        {
            "age": datediff(lit(start), "pickup_date") - 1,
            "weekday": F.weekday("pickup_date"),
        }
    )
    decayed_totals_sql = _weekday_totals_sql(
        f"trips * pow(0.5, age / {_HALF_LIFE_DAYS})"
    )
    weekly_exprs = [
        f"coalesce(sum(IF(age DIV 7 = {week}, trips, 0)), 0)"
        for week in range(_TREND_WEEKS)
    ]
    city_by_weekday, weekly_totals = history.selectExpr(
        decayed_totals_sql, f"array({', '.join(weekly_exprs)})"
    ).first()
    city_total = sum(city_by_weekday) or 1.0
    zones = history.groupBy("pickup_location_id").agg(
        expr(decayed_totals_sql).alias("rhythm"),
        expr(_weekday_totals_sql("IF(age < 7, trips, 0)")).alias("last"),
    )

    weekday = F.weekday("pickup_date")
    week = floor(datediff("pickup_date", lit(start)) / 7).cast("int")
    zone_total = aggregate("rhythm", lit(0.0), lambda total, trips: total + trips)
    prior = lit(city_by_weekday)[weekday] / city_total * _SEASONALITY_PRIOR_TRIPS
    weekday_share = (col("rhythm")[weekday] + prior) / (
        zone_total + _SEASONALITY_PRIOR_TRIPS
    )
    city_forecast = lit(_extrapolate_weekly_totals(weekly_totals, weeks))[week]
    return (
        explode_date_range(
            zones, "pickup_date", start, start + timedelta(days=7 * weeks - 1)
        )
        .join(daily.filter(col("pickup_date") >= start), _ZONE_DAY, "left")
        .select(
            *_ZONE_DAY,
            zeroifnull("trips").alias("actual_trips"),
            (city_forecast * zone_total / city_total * weekday_share).alias(
                "forecast_trips"
            ),
            col("last")[weekday].alias("baseline_trips"),
        )
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute the mean squared error of the forecast and of its baseline."""
    return forecast.selectExpr(
        "count(*) AS zone_days",
        "avg(pow(forecast_trips - actual_trips, 2)) AS model_error",
        "avg(pow(baseline_trips - actual_trips, 2)) AS baseline_error",
    )


def cluster_zones(fact: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Cluster zones by their 24 hourly pickup shares using k-means weighted by trip count."""
    hourly = fact.groupBy(
        "pickup_location_id", hour("pickup_datetime").alias("hour")
    ).count()
    shares = "transform(sequence(0, 23), hour -> coalesce(try_element_at(hours, hour), 0) / trips)"
    profiles = (
        hourly.groupBy("pickup_location_id")
        .agg(
            F.sum("count").alias("trips"),
            map_from_entries(collect_list(struct("hour", "count"))).alias("hours"),
        )
        .selectExpr("pickup_location_id", "trips", f"{shares} AS profile")
    )
    return weighted_kmeans(profiles, "profile", "trips", n_clusters).drop("profile")


def _weekday_totals_sql(value_sql: str) -> str:
    totals = (
        f"coalesce(sum(IF(weekday = {day}, {value_sql}, 0)), 0)" for day in _WEEKDAYS
    )
    return f"array({', '.join(totals)})"


def _extrapolate_weekly_totals(weekly_totals: list[int], weeks: int) -> list[float]:
    """Extrapolate weekly totals, given most recent first, using a damped trend.

    The slope is the median of pairwise slopes (Theil-Sen), so it is robust to an incomplete week.
    """
    points = [(-age, trips) for age, trips in enumerate(weekly_totals)]
    slope = median(
        (y2 - y1) / (x2 - x1) for (x1, y1), (x2, y2) in combinations(points, 2)
    )
    level = median(y - slope * x for x, y in points)
    projected = []
    for step in range(1, weeks + 1):
        level += slope * _TREND_DAMPING**step
        projected.append(max(level, 0.0))
    return projected
