"""Calendar operators: gap-filled daily series, week buckets, complete weeks and growth.

Series are small after aggregation (one row per key and day), so windows over
a series key and the explode of a date sequence stay cheap at any input size.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaselens.functions.numbers import growth

# Week-end keys 1-5 end on Monday-Friday; 6 and 7 both end on Sunday.
_KEY_DAYS = {1: "MO", 2: "TU", 3: "WE", 4: "TH", 5: "FR", 6: "SU", 7: "SU"}
_NAME_DAYS = {"monday": "MO", "tuesday": "TU", "wednesday": "WE", "thursday": "TH", "friday": "FR",
              "saturday": "SA", "sunday": "SU"}


def week_end_day(end) -> str:
    if isinstance(end, int):
        return _KEY_DAYS[end]
    return _NAME_DAYS[str(end).strip().lower()]


def week_end(date_col: Column, end=7) -> Column:
    """First date on or after ``date_col`` that falls on the chosen week-end weekday."""
    return F.next_day(F.date_sub(date_col, 1), week_end_day(end))


def week_start(date_col: Column) -> Column:
    """The Monday of the Monday-Sunday week holding ``date_col``."""
    return F.date_sub(F.next_day(date_col, "MO"), 7)


def complete_weeks(daily: DataFrame, measures: Sequence[str], series: Sequence[str] = (),
                   date_col: str = "order_date", end=7) -> DataFrame:
    """Sum ``measures`` over weeks that have rows for 7 distinct dates, labelled first-last date."""
    g = (daily.withColumn("week_end", week_end(F.col(date_col), end))
         .groupBy(*series, "week_end")
         .agg(*[F.sum(m).alias(m) for m in measures],
              F.min(date_col).alias("_first"), F.max(date_col).alias("_last"),
              F.count_distinct(date_col).alias("_days")))
    label = F.concat(F.date_format("_first", "yyyyMMdd"), F.lit("-"), F.date_format("_last", "yyyyMMdd"))
    return (g.filter(F.col("_days") == 7).withColumn("week_label", label)
            .select(*series, "week_end", "week_label", *measures))


def full_weeks(daily_dates: DataFrame, date_col: str = "order_date", end=7) -> DataFrame:
    """Week ends of the weeks in which ``daily_dates`` covers all 7 dates."""
    return (daily_dates.select(F.col(date_col)).distinct()
            .groupBy(week_end(F.col(date_col), end).alias("week_end"))
            .agg(F.count(F.lit(1)).alias("_days")).filter(F.col("_days") == 7).select("week_end"))


def date_spine(daily: DataFrame, series: str, as_of: dt.date | Column, value: str = "orders",
               date_col: str = "order_date", pad_days: int = 16) -> DataFrame:
    """One row per series and date from min(first date, as_of - pad + 1) to ``as_of``; gaps are 0."""
    as_of_lit = as_of if isinstance(as_of, Column) else F.lit(as_of)
    starts = daily.groupBy(series).agg(F.min(date_col).alias("_first"))
    spine = starts.select(series, F.explode(F.sequence(
        F.least(F.col("_first"), F.date_sub(as_of_lit, pad_days - 1)), as_of_lit)).alias(date_col))
    values = daily.filter(F.col(date_col) <= as_of_lit).select(series, date_col, value)
    return (spine.join(values, [series, date_col], "left")
            .withColumn(value, F.coalesce(F.col(value), F.lit(0)).cast("long")))


def with_growth(df: DataFrame, value: str, series: Sequence[str], order_col: str, out: str = "growth") -> DataFrame:
    """Growth of ``value`` over the previous row of the same series."""
    w = Window.partitionBy(*series).orderBy(order_col)
    return df.withColumn(out, growth(F.col(value), F.lag(value).over(w)))


def with_change(df: DataFrame, value: str, series: Sequence[str], order_col: str, out: str) -> DataFrame:
    """Difference of ``value`` from the previous row of the same series."""
    w = Window.partitionBy(*series).orderBy(order_col)
    return df.withColumn(out, F.col(value) - F.lag(value).over(w))
