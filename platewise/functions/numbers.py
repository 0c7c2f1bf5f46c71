"""Numeric column helpers. Monetary amounts stay exact decimals; ratios are doubles from a single final division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

PRICE_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"
WIDE_TOTAL_TYPE = "decimal(30,2)"
INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def zero_if_null(value: ColumnOrName, dtype: str = "long") -> Column:
    return F.coalesce(to_column(value).cast(dtype), F.lit(0).cast(dtype))


def total(amount: ColumnOrName, dtype: str = TOTAL_TYPE) -> Column:
    """Aggregate function: return the exact sum, or null if there are no non-null values."""
    return F.sum(amount).cast(dtype)


def sum_where(
    condition: Column, amount: ColumnOrName, dtype: str = TOTAL_TYPE
) -> Column:
    """Aggregate function: return the exact sum over rows matching ``condition``, or 0 if none match."""
    return zero_if_null(F.sum(F.when(condition, to_column(amount))), dtype)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return ratio(to_column(numerator).cast("double") * 100, denominator)


def percent_of_rows(condition: Column) -> Column:
    """Aggregate function: return the percentage of rows matching ``condition``. Null counts as false."""
    return percent(F.count_if(condition), F.count("*"))


def growth_percent(current: ColumnOrName, previous: ColumnOrName) -> Column:
    return percent(to_column(current) - to_column(previous), previous)


def rounded_quotient(
    dividend: ColumnOrName, divisor: ColumnOrName, dtype: str = TOTAL_TYPE
) -> Column:
    """Divide a decimal of scale at most 2 by a positive integer, rounding half away from zero to two places.

    Uses integer division to avoid double rounding: decimal division would round to six places first,
    which can change the last digit.
    """
    hundredths = (to_column(dividend).cast("decimal(32,2)") * 100).cast("decimal(32,0)")
    safe_divisor = F.nullif(to_column(divisor).cast("decimal(32,0)"), F.lit(0))
    magnitude = F.call_function(
        "div", F.abs(hundredths) * 2 + safe_divisor, safe_divisor * 2
    )
    return (
        F.when(hundredths < 0, -magnitude).otherwise(magnitude).cast("decimal(20,0)")
        / 100
    ).cast(dtype)
