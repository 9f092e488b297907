"""Exact arithmetic for monetary amounts and distances.

Summing doubles depends on partition merge order, and summing decimals is several times more
expensive. Nearly all amounts are small and in whole cents, so those are summed as integers and
only the rest fall back to decimals. Totals are cast to double last, for display.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, try_divide

EXACT_DECIMAL_TYPE = "decimal(38,9)"

# Below this dollar limit, 900 billion amounts can be summed in cents without 64-bit overflow.
_SMALL_AMOUNT_LIMIT = 100_000


def exact(column: str) -> Column:
    """Cast the column to an exact decimal."""
    return col(column).cast(EXACT_DECIMAL_TYPE)


def decimal_sum_sql(column: str) -> str:
    """Return SQL for the exact decimal sum of a numeric column; null if there are no values."""
    value = f"double({column})"
    cents = f"rint({value} * 100)"
    is_fast_path = f"(abs({value}) < {_SMALL_AMOUNT_LIMIT} AND {cents} / 100 = {value})"
    # Use one digit less than the maximum precision so adding the partial sums preserves scale.
    fast_path_sum, fallback_sum = (
        f"CAST({partial_sum} AS decimal(37,9))"
        for partial_sum in (
            f"sum(bigint({cents})) FILTER (WHERE {is_fast_path}) * 0.01",
            f"sum(CAST({column} AS {EXACT_DECIMAL_TYPE})) FILTER (WHERE NOT {is_fast_path})",
        )
    )
    return (
        f"coalesce({fast_path_sum} + {fallback_sum}, {fast_path_sum}, {fallback_sum})"
    )


def rounded_sum_sql(column: str) -> str:
    """Return SQL for the exact sum as a double, rounded half away from zero to two places."""
    return f"double(round({decimal_sum_sql(column)}, 2))"


def rounded_mean_sql(column: str) -> str:
    """Return SQL for the exact mean as a double, rounded half away from zero to two places."""
    # Lower precision gives the quotient a scale of 14, enough to round a mean of 10^12 values.
    mean = (
        f"try_divide(CAST({decimal_sum_sql(column)} AS decimal(33,9)), count({column}))"
    )
    return f"double(round({mean}, 2))"


def decimal_sum(column: str) -> Column:
    """Return the exact sum as a decimal, for further aggregation or comparison."""
    return expr(decimal_sum_sql(column))


def exact_sum(column: str) -> Column:
    """Return the exact sum cast to double, or null if there are no values."""
    return decimal_sum(column).cast("double")


def rounded_sum(column: str) -> Column:
    """Return the exact sum rounded to two decimal places."""
    return expr(rounded_sum_sql(column))


def rounded_mean(column: str) -> Column:
    """Return the exact mean rounded to two decimal places."""
    return expr(rounded_mean_sql(column))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide at full double precision, returning null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
