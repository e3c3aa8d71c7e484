"""Reusable column expressions for marts, metrics and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands of the customer dimension: upper bounds (exclusive) and labels.
AGE_BANDS = [(30, "18-29"), (45, "30-44"), (60, "45-59")]
AGE_BAND_OLDEST = "60+"
AGE_BAND_UNKNOWN = "Unknown"
AGE_BAND_VALUES = ["18-29", "30-44", "45-59", "60+", "Unknown"]

# The widest decimal Spark keeps; sums of money are reported at this precision.
SUM_MONEY = "decimal(38,2)"


def age_band(age: Column | str = "age") -> Column:
    """Band an age; under 30 (including under-18s and 0) is ``18-29``, NULL is ``Unknown``."""
    age = F.col(age) if isinstance(age, str) else age
    expr = F.when(age.isNull(), F.lit(AGE_BAND_UNKNOWN))
    for upper, label in AGE_BANDS:
        expr = expr.when(age < upper, F.lit(label))
    return expr.otherwise(F.lit(AGE_BAND_OLDEST))


def flag_equals(name: str, value: str) -> Column:
    """True exactly when the text equals ``value`` (case and spaces count); NULL gives false.

    Built with null-safe equality so the predicate still reaches the Parquet scan.
    """
    return F.col(name).eqNullSafe(F.lit(value))


def money_sum(col: Column | str) -> Column:
    """Sum of a money column, widened to ``decimal(38,2)``; NULL when no value counts."""
    col = F.col(col) if isinstance(col, str) else col
    return F.sum(col).cast(SUM_MONEY)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; NULL when the divisor is 0 or NULL."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def exact_round1(total: Column, count: Column) -> Column:
    """Mean ``total / count`` of integers, rounded to one decimal, halves away from zero.

    Computed in integer arithmetic, so a mean such as 41.65 rounds up exactly
    instead of through a binary double. NULL when ``count`` is 0 or NULL.
    """
    total = total.cast("long")
    count = count.cast("long")
    tenths = F.floor((F.abs(total) * 20 + count) / (count * 2))
    signed = F.when(total < 0, -tenths).otherwise(tenths)
    return F.when(count > 0, signed.cast("double") / 10.0)


def date_grain(col: Column | str, grain: str) -> Column:
    """Truncate a date to ``day``, ``week`` (Monday), ``month``, ``quarter`` or ``year``.

    Returns a date; the bare column for ``day``.
    """
    col = F.col(col) if isinstance(col, str) else col
    grain = grain.lower()
    if grain == "day":
        return col
    if grain == "week":
        return F.date_trunc("week", col).cast("date")
    if grain in ("month", "quarter", "year"):
        return F.trunc(col, grain)
    raise ValueError(f"unknown time grain {grain!r}; use day, week, month, quarter or year")
