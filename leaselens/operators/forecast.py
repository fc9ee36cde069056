"""How much of the unpaid rent will come in, judged by how promptly instalments have been paid so far."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def payment_shares(schedule: DataFrame, as_of: dt.date) -> DataFrame:
    """``lag`` and ``share``: of the instalments still unpaid that many days after their due date, the part paid on that day.

    An instalment is watched up to its payment or ``as_of``.  Instalments are counted by the day on which that ends, so
    everything after the first aggregate has at most one row per day.  Lags at which nobody paid are left out.
    """
    end = F.lit(as_of)
    paid = F.coalesce(F.to_date("reality_refund_date") <= end, F.lit(False))
    last_lag = F.datediff(F.when(paid, F.to_date("reality_refund_date")).otherwise(end), F.to_date("refund_date"))
    days = schedule.where(F.col("refund_date").isNotNull()).groupBy(last_lag.alias("lag")).agg(F.count_if(paid).alias("paid"), F.count("*").alias("ended"))
    watched = F.sum("ended").over(Window.orderBy(F.desc("lag")))
    return days.select("lag", (F.col("paid") / watched).alias("share")).where("share > 0")


def rent_forecast(schedule: DataFrame, as_of: dt.date) -> DataFrame:
    """Per month, the unpaid rent due in it and the rent expected to come in.

    ``schedule`` holds one row per order and period; rows without a due date are left out.  Unpaid rent is summed up by due
    date first.  For each due date, the shares of the days to come are chained: rent comes in on a day if it did not on any before.
    """
    end = F.lit(as_of)
    still_unpaid = F.col("refund_date").isNotNull() & F.coalesce(F.to_date("reality_refund_date") > end, F.lit(True))
    unpaid = schedule.where(still_unpaid).groupBy(F.to_date("refund_date").alias("due")).agg(
        F.coalesce(F.sum("money"), F.lit(0)).cast("decimal(28,2)").alias("money"))
    shares = payment_shares(schedule, as_of).agg(F.array_sort(F.collect_list(F.struct("lag", "share")))).scalar()
    days = unpaid.select("due", "money", F.explode(shares).alias("day")).where(F.col("day.lag") > F.datediff(end, F.col("due")))
    earlier = Window.partitionBy("due").orderBy("day.lag").rowsBetween(Window.unboundedPreceding, -1)
    chance = F.col("day.share") * F.coalesce(F.product(1 - F.col("day.share")).over(earlier), F.lit(1.0))
    expected = days.select(F.date_add("due", F.col("day.lag")).alias("date"), "money", chance.alias("chance")).where("chance > 0")
    nothing = F.lit(0).cast("decimal(28,2)")
    rows = unpaid.select(F.trunc("due", "month").alias("month"), F.col("money").alias("due_amount"), F.lit(0.0).alias("expected_amount")).union(
        expected.select(F.trunc("date", "month"), nothing, F.col("money").cast("double") * F.col("chance")))
    return rows.groupBy("month").agg(F.sum("due_amount").cast("decimal(28,2)").alias("due_amount"), F.sum("expected_amount").alias("expected_amount"))
