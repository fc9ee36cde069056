"""Ratios, growth and percent display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def growth(current: Column, previous: Column) -> Column:
    """(c - p) / p; +Infinity when p = 0 and c > 0, -Infinity when p = 0 otherwise."""
    c = current.cast("double")
    p = previous.cast("double")
    return (F.when(p.isNull(), F.lit(None).cast("double"))
            .when(p == 0, F.when(c > 0, F.lit(float("inf"))).otherwise(F.lit(float("-inf"))))
            .otherwise(F.try_divide(c - p, p)))


def percent_text(num: Column, den: Column) -> Column:
    """x * 100 rounded half-even to two decimals and '%'; 'nan%' for 0/0 and 'inf%' for n/0."""
    value = F.try_divide(num.cast("double"), den.cast("double"))
    shown = F.concat(_fmt(value * 100), F.lit("%"))
    return (F.when(den == 0, F.when(num == 0, F.lit("nan%"))
                   .when(num > 0, F.lit("inf%")).otherwise(F.lit("-inf%")))
            .otherwise(shown))


def _fmt(x: Column) -> Column:
    # format_number with a pattern uses DecimalFormat, whose default rounding is half-even.
    return F.call_function("format_number", x, F.lit("0.00"))
