"""How late contracts are at each month end, and how they move between lateness buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaselens.functions.numbers import ratio

CLOSED, NEW = "closed", "new"
#: Buckets by the most days that the earliest open instalment is past due; later ones are in the last bucket.
BUCKETS = ((0, "current"), (30, "d1_30"), (60, "d31_60"), (90, "d61_90"))
LAST_BUCKET = "d91_plus"


def last_month_end(as_of: dt.date) -> dt.date:
    """The latest month end that is not after ``as_of``."""
    following = as_of + dt.timedelta(days=1)
    return following.replace(day=1) - dt.timedelta(days=1)


def _bucket(days: Column) -> Column:
    named = F.when(days.isNull(), F.lit(CLOSED))
    for most, name in BUCKETS:
        named = named.when(days <= most, F.lit(name))
    return named.otherwise(F.lit(LAST_BUCKET))


def month_end_book(schedule: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per contract and month end since its first due date: ``bucket``, the one before it and the ``overdue_amount``.

    ``schedule`` holds one row per order and period; rows without a due date are left out.  An instalment is open at a
    month end if it is not paid by then.  The periods of a contract are few, so they are gathered in one row and looked
    through once for each month end.
    """
    due = schedule.where(F.col("refund_date").isNotNull())
    instalment = F.struct(F.to_date("refund_date").alias("due"), F.to_date("reality_refund_date").alias("paid"),
                          F.coalesce("money", F.lit(0)).cast("decimal(28,2)").alias("money"))
    contracts = due.groupBy("order_id").agg(F.collect_list(instalment).alias("rows"), F.trunc(F.min("refund_date"), "month").alias("first"))
    last = F.lit(last_month_end(as_of).replace(day=1))
    months = F.when(F.col("first") <= last, F.sequence("first", last, F.expr("interval 1 month")))
    ends = contracts.select("order_id", "rows", F.explode(months).alias("month")).withColumn("month_end", F.last_day("month"))
    still_open = F.filter("rows", lambda r: r.paid.isNull() | (r.paid > F.col("month_end")))
    late = F.aggregate(F.filter("open", lambda r: r.due < F.col("month_end")), F.lit(0).cast("decimal(28,2)"), lambda total, r: (total + r.money).cast("decimal(28,2)"))
    booked = ends.withColumn("open", still_open).select(
        "order_id", "month_end", _bucket(F.datediff("month_end", F.array_min(F.transform("open", lambda r: r.due)))).alias("bucket"), late.alias("overdue_amount"))
    earlier = F.lag("bucket").over(Window.partitionBy("order_id").orderBy("month_end"))
    return booked.select("order_id", "month_end", F.coalesce(earlier, F.lit(NEW)).alias("from_bucket"), "bucket", "overdue_amount")


def roll_rates(book: DataFrame) -> DataFrame:
    """Contracts of the book by month end and move, with their share of those that left the same bucket."""
    moves = book.groupBy("month_end", "from_bucket", F.col("bucket").alias("to_bucket")).agg(
        F.count("*").alias("contracts"), F.sum("overdue_amount").cast("decimal(28,2)").alias("overdue_amount"))
    left = F.sum("contracts").over(Window.partitionBy("month_end", "from_bucket"))
    return moves.withColumn("roll_rate", ratio(F.col("contracts"), left))
