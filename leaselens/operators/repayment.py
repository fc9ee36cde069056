"""Instalment schedules: deduplication, lateness, payment state and the wide ledger.

All operators key on ``order_id``; the windows and the pivot share that
partitioning, so a ledger costs one shuffle of the schedule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaselens.functions.numbers import ratio
from leaselens.operators.rows import first_per_key

DEFAULT_AS_OF = "2025-09-14"
LEDGER_PERIODS = 12

# Payment and lateness labels of an instalment.
UNPAID, PAID_OFF, PARTIAL = "未还款", "已还清", "部分还款"
OVERDUE, NOT_OVERDUE = "已逾期", "未逾期"


def instalment_dedup(instalments: DataFrame) -> DataFrame:
    """One row per (order, period): the latest due date, NULL due dates last, ties by greater seq."""
    return first_per_key(instalments, ["order_id", "sort"],
                         [F.col("refund_date").desc_nulls_last(), F.col("seq").desc()])


def _as_of_date(as_of: str) -> Column:
    return F.lit(dt.date.fromisoformat(as_of[:10]))


def overdue_days(schedule: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Add ``days_late`` (dates compared, a late payment still counts) and ``is_overdue``."""
    end = F.coalesce(F.to_date("reality_refund_date"), _as_of_date(as_of))
    late = F.when(F.col("refund_date").isNotNull(),
                  F.greatest(F.lit(0), F.datediff(end, F.to_date("refund_date"))))
    return schedule.withColumn("days_late", late.cast("int")).withColumn("is_overdue", F.col("days_late") > 0)


def instalment_status(schedule: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Lateness (timestamps compared) and payment state of each instalment, with the discount."""
    as_of_ts = F.lit(dt.datetime.fromisoformat(as_of if len(as_of) > 10 else as_of + " 00:00:00"))
    due = F.coalesce(F.col("money"), F.lit(0).cast("decimal(18,2)"))
    paid = F.coalesce(F.col("real_pay_money"), F.lit(0).cast("decimal(18,2)"))
    payment = F.when(paid == 0, F.lit(UNPAID)).when(paid == due, F.lit(PAID_OFF)).otherwise(F.lit(PARTIAL))
    paid_at, due_at = F.col("reality_refund_date"), F.col("refund_date")
    late = (paid_at.isNull() & (as_of_ts > due_at)) | F.coalesce(paid_at > due_at, F.lit(False))
    overdue = F.when(due_at.isNotNull(), F.when(late, F.lit(OVERDUE)).otherwise(F.lit(NOT_OVERDUE)))
    discount = F.when(paid != 0, due - paid).otherwise(F.lit(0)).cast("decimal(19,2)")
    return schedule.select("*", overdue.alias("overdue"), payment.alias("payment"),
                           F.concat(overdue, F.lit(","), payment).alias("state"), discount.alias("discount"))


def first_overdue(late: DataFrame) -> DataFrame:
    """Per order: earliest due date among overdue instalments, and how many are overdue."""
    over = F.coalesce(F.col("is_overdue"), F.lit(False))
    return late.groupBy("order_id").agg(
        F.min(F.when(over, F.to_date("refund_date"))).alias("first_overdue_due"),
        F.count_if(over).alias("overdue_periods"))


def dated_schedule(instalments: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per order and period with its lateness, payment state and discount, and the order's first overdue due date.

    Dealing the rows out by order once serves every step, and a join by order after it.
    """
    rows = instalment_status(overdue_days(instalment_dedup(instalments.repartition("order_id")), as_of), as_of)
    overdue_due = F.when(F.col("is_overdue"), F.to_date("refund_date"))
    return rows.withColumn("first_overdue_due", F.min(overdue_due).over(Window.partitionBy("order_id")))


def contract_snapshot(late: DataFrame) -> DataFrame:
    """One instalment per order: the earliest overdue one, else the earliest one."""
    over = F.coalesce(F.col("is_overdue"), F.lit(False))
    picked = first_per_key(late.withColumn("_over", over), ["order_id"],
                           [F.col("_over").desc(), F.col("refund_date").asc_nulls_last(), F.col("sort").asc()])
    return picked.select("order_id", "sort", "refund_date", "days_late", F.col("_over").alias("is_overdue"))


def paid_rent(schedule: DataFrame) -> DataFrame:
    """Per order: total paid, first-period rent and number of periods."""
    return schedule.groupBy("order_id").agg(
        F.sum(F.coalesce(F.col("real_pay_money"), F.lit(0).cast("decimal(18,2)"))).alias("paid_total"),
        F.coalesce(F.max(F.when(F.col("sort") == 1, F.col("money"))),
                   F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("first_rent"),
        F.count(F.lit(1)).alias("periods"))


def collections_daily(schedule: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per due date up to ``as_of``: amounts due and collected and instalments still unpaid."""
    zero = F.lit(0).cast("decimal(18,2)")
    due = schedule.filter(F.col("refund_date").isNotNull() & (F.to_date("refund_date") <= _as_of_date(as_of)))
    g = due.groupBy(F.to_date("refund_date").alias("due_date")).agg(
        F.count(F.lit(1)).alias("instalments"),
        F.sum(F.coalesce(F.col("money"), zero)).alias("due_amount"),
        F.sum(F.coalesce(F.col("real_pay_money"), zero)).alias("paid_amount"),
        F.count_if(F.col("reality_refund_date").isNull()).alias("unpaid"))
    return g.withColumn("collection_rate", ratio(F.col("paid_amount"), F.col("due_amount")))


def order_pay_type(payments: DataFrame) -> DataFrame:
    """Per order: the pay type of its earliest payment record."""
    first = first_per_key(payments, ["order_id"], [F.col("pay_time").asc_nulls_last(), F.col("seq").asc()])
    return first.select("order_id", F.col("pay_type").alias("order_pay_type"))


LEDGER_FIELDS = ("due_date", "due_amount", "paid_date", "paid_amount", "pay_type", "discount", "status")


def instalment_pivot(status_rows: DataFrame, pay_types: DataFrame, periods: int = LEDGER_PERIODS) -> DataFrame:
    """Wide ledger: ``pNN_<field>`` for periods 1..``periods``; later periods are dropped.

    Each cell is the first non-NULL value of that period; a missing period keeps
    only its number.  Paid periods carry the order's pay type.
    """
    rows = (status_rows.filter(F.col("sort").between(1, periods)).join(pay_types, "order_id", "left")
            .select("order_id", "sort", "seq",
                    F.col("refund_date").alias("due_date"), F.col("money").alias("due_amount"),
                    F.col("reality_refund_date").alias("paid_date"), F.col("real_pay_money").alias("paid_amount"),
                    F.when(F.col("status") == 3, F.col("order_pay_type")).alias("pay_type"),
                    "discount", F.col("state").alias("status")))
    aggs = []
    for n in range(1, periods + 1):
        for field in LEDGER_FIELDS:
            cell = F.when((F.col("sort") == n) & F.col(field).isNotNull(), F.col("seq"))
            aggs.append(F.min_by(F.col(field), cell).alias(f"p{n:02d}_{field}"))
    wide = rows.groupBy("order_id").agg(*aggs)
    ordered = ["order_id"]
    for n in range(1, periods + 1):
        ordered.append(F.lit(n).alias(f"p{n:02d}_period"))
        ordered += [f"p{n:02d}_{field}" for field in LEDGER_FIELDS]
    return wide.select(*ordered)
