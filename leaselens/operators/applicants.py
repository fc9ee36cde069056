"""What was known about applicants at the time of each of their orders.

Orders, due dates and payments of a person form one time line, and the history of an order is a running sum over what
lies before it.  The time line is cut into days: sums within a day come from that day alone, and only one row per
person and day is carried on to the days after it.  So a person with very many orders is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_LIMIT, MONTH_LIMIT = 5, 10
#: Place on the time line after all orders of the same instant.
_AFTER_ORDERS = (1 << 63) - 1


def _time_line(orders: DataFrame, schedule: DataFrame) -> DataFrame:
    """Events of each ``person`` at ``time``, ordered by ``place`` and ``step`` within an instant.

    An order counts 1 in ``placed``.  An instalment adds 1 to ``unpaid`` and its money to ``owed`` once it is due and its
    order is placed, and takes both back once it is paid.
    """
    zero, none = F.lit(0).cast("long"), F.lit(0).cast("decimal(28,2)")
    placed = orders.select("person", F.col("create_time").alias("time"), F.col("order_id").alias("place"), F.lit(0).alias("step"),
                           "order_id", F.lit(1).cast("long").alias("placed"), zero.alias("unpaid"), none.alias("owed"))
    due, paid, created = F.col("refund_date"), F.col("reality_refund_date"), F.col("create_time")
    money = F.coalesce("money", F.lit(0)).cast("decimal(28,2)")

    def event(time, place, sign):
        return F.struct(time.alias("time"), place.cast("long").alias("place"), F.lit(sign).cast("long").alias("unpaid"), (money * sign).cast("decimal(28,2)").alias("owed"))

    early = due < created
    opened = event(F.when(early, created).otherwise(due), F.when(early, F.col("order_id")).otherwise(F.lit(_AFTER_ORDERS)), 1)
    events = F.when(paid.isNull(), F.array(opened)).when(F.when(early, paid >= created).otherwise(paid > due), F.array(opened, event(paid, F.lit(_AFTER_ORDERS), -1)))
    rent = (orders.join(schedule.where(due.isNotNull()).select("order_id", "refund_date", "reality_refund_date", "money"), "order_id")
            .select("person", F.explode(events).alias("e"))
            .select("person", "e.time", "e.place", F.lit(1).alias("step"), F.lit(None).cast("long").alias("order_id"), zero.alias("placed"), "e.unpaid", "e.owed"))
    return placed.unionByName(rent).withColumn("day", F.to_date("time"))


def applicant_history(orders: DataFrame, schedule: DataFrame) -> DataFrame:
    """Per order: the person's earlier orders, and their instalments that were overdue when it was placed.

    ``orders`` holds ``order_id``, ``create_time`` and ``person``; an order without a person gets NULLs.  ``schedule`` holds one
    row per order and period.  Orders of one instant follow each other by id.  ``orders_today`` and ``orders_month`` count the
    order itself too; ``day_limit`` and ``month_limit`` tell whether they reach what the reject rules allow.
    """
    events = _time_line(orders.where(F.col("person").isNotNull()), schedule)
    sums = ("placed", "unpaid", "owed")
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    total = lambda name, window: F.coalesce(F.sum(name).over(window), F.lit(0))

    days = events.groupBy("person", "day").agg(*[F.sum(s).alias(s) for s in sums])
    earlier = before(Window.partitionBy("person").orderBy("day"))
    this_month = before(Window.partitionBy("person", F.trunc("day", "month")).orderBy("day"))
    days = days.select("person", "day", *[total(s, earlier).alias(f"{s}_earlier") for s in sums], total("placed", this_month).alias("placed_month"))

    today = before(Window.partitionBy("person", "day").orderBy("time", "place", "step"))
    known = events.select("person", "day", "order_id", *[total(s, today).alias(f"{s}_today") for s in sums]).where("order_id is not null").join(days, ["person", "day"])
    c = F.col
    known = known.select(
        "order_id", (c("placed_earlier") + c("placed_today")).alias("earlier_orders"), (c("placed_today") + 1).alias("orders_today"),
        (c("placed_month") + c("placed_today") + 1).alias("orders_month"),
        (c("unpaid_earlier") + c("unpaid_today")).alias("overdue_instalments"), (c("owed_earlier") + c("owed_today")).cast("decimal(28,2)").alias("overdue_amount"))
    known = known.select("order_id", "earlier_orders", "orders_today", "orders_month", (c("orders_today") >= DAY_LIMIT).alias("day_limit"),
                         (c("orders_month") >= MONTH_LIMIT).alias("month_limit"), "overdue_instalments", "overdue_amount")
    nobody = orders.where(F.col("person").isNull()).select("order_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in known.schema if f.name != "order_id"])
    return known.unionByName(nobody)
