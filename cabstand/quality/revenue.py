"""Audits of the amounts used to calculate all revenue metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, least, month

from cabstand.functions.amounts import decimal_sum, exact, exact_sum
from cabstand.functions.times import within_years_sql, year_and_month
from cabstand.operators.joins import apply_bloom_filter
from cabstand.plans.fact import TRIP_KEY

CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "ehail_fee",
)


def reconcile_totals_with_charges(records: DataFrame) -> DataFrame:
    """Compare total amounts with the sum of their charges, per service and vendor.

    Reports the mismatch count and the net difference. Null charges count as zero, and records
    with a null total are excluded.
    """
    # Whole cents are exact as doubles, and much cheaper to add than ten decimal columns.
    charge_cents_sql = " + ".join(
        f"rint(coalesce({name}, 0) * 100)" for name in CHARGE_COLUMNS
    )
    return (
        records.filter("total_amount IS NOT NULL")
        .withColumn(
            "gap", expr(f"(rint(total_amount * 100) - ({charge_cents_sql})) / 100")
        )
        .groupBy("service_type", "vendor_id")
        .agg(
            count("*").alias("row_count"),
            count_if(col("gap") != 0).alias("mismatched_rows"),
            exact_sum("gap").alias("net_gap"),
        )
    )


def match_reversals(records: DataFrame) -> DataFrame:
    """Count matched and unmatched reversals (negative totals) per service and pickup month.

    Reversals and charges are counted per trip and amount. The smaller count is the number of
    matches, so matching is one-to-one without materializing any pairs. A Bloom filter ensures
    that only charges that may have a reversal are shuffled.
    """
    match_key = ["service_type", *TRIP_KEY, "amount"]
    transactions = records.filter("total_amount <> 0").withColumn(
        "amount", F.abs("total_amount")
    )
    counts = (
        apply_bloom_filter(
            transactions, transactions.filter("total_amount < 0"), match_key
        )
        .groupBy(match_key)
        .agg(
            count_if(col("total_amount") < 0).alias("reversals"),
            count_if(col("total_amount") > 0).alias("charges"),
        )
        .filter("reversals > 0")
    )
    match_count = least("reversals", "charges")
    return counts.groupBy("service_type", *year_and_month()).agg(
        F.sum("reversals").alias("reversals"),
        F.sum(match_count).alias("matched"),
        F.sum(col("reversals") - match_count).alias("unmatched"),
        F.sum(match_count * exact("amount")).cast("double").alias("cancelled_amount"),
    )


def reconcile_lake_with_fact(lake: DataFrame, fact: DataFrame, year: int) -> DataFrame:
    """Compare trip counts and revenue (lake minus mart) per month and service for ``year``."""

    def aggregate_monthly(trips: DataFrame, source: str) -> DataFrame:
        return (
            trips.filter(within_years_sql("pickup_datetime", year, year))
            .groupBy(month("pickup_datetime").alias("month"), "service_type")
            .agg(
                count("*").alias(f"{source}_count"),
                decimal_sum("total_amount").alias(source),
            )
        )

    joined = aggregate_monthly(lake, "lake").join(
        aggregate_monthly(fact, "mart"), ["month", "service_type"], "full"
    )
    return joined.fillna(0).selectExpr(
        "month",
        "service_type",
        "lake_count AS lake_trips",
        "mart_count AS mart_trips",
        "lake_count - mart_count AS trip_difference",
        "double(lake) AS lake_revenue",
        "double(mart) AS mart_revenue",
        "double(lake - mart) AS revenue_difference",
    )
