"""Exact order statistics per group, without sorting a group's rows in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from cabstand.functions.amounts import decimal_sum

LOWER_QUARTILE = Fraction(1, 4)
MEDIAN = Fraction(1, 2)
UPPER_QUARTILE = Fraction(3, 4)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    sums: Sequence[str] = (),
) -> DataFrame:
    """Return each group's ``row_count`` n and, for each quantile q, the value at rank ceil(q * n).

    Rows are first counted per distinct value, and only that histogram is ranked. For discrete
    values such as minutes or cents, it stays small regardless of group size. The columns in
    ``sums`` are summed as decimals in the same pass. ``value_col`` must not contain nulls.
    """
    subtotal_exprs = [decimal_sum(name).alias(name) for name in sums]
    histogram_df = df.groupBy(*keys, value_col).agg(
        count("*").alias("row_count"), *subtotal_exprs
    )
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = histogram_df.select(
        "*",
        F.sum("row_count").over(running_window).alias("last_rank"),
        F.sum("row_count").over(group_window).alias("group_size"),
    )
    quantile_exprs = [
        expr(
            f"min({value_col}) FILTER (WHERE last_rank * {q.denominator} >= group_size * {q.numerator})"
        ).alias(name)
        for name, q in quantiles.items()
    ]
    total_exprs = [F.sum(name).alias(name) for name in sums]
    return ranked_df.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"), *quantile_exprs, *total_exprs
    )
