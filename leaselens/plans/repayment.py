"""Repayment reports over instalment schedules, as of a date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.config import FULFILLED_STATUSES, NOT_APPLIED_STATUSES
from leaselens.functions import codes, identity
from leaselens.functions.numbers import ratio
from leaselens.operators import delinquency as dq
from leaselens.operators import forecast as fc
from leaselens.operators import funnel as fn
from leaselens.operators import repayment as rp
from leaselens.operators import scoring
from leaselens.operators.applicants import applicant_history
from leaselens.operators.coverage import rank_rules
from leaselens.operators.orders import first_lines, latest_orders, note_summary
from leaselens.plans.facts import OrderModel
from leaselens.plans.queries import model
from leaselens.session import work_dir
from leaselens.sources.tables import Tables

AS_OF = rp.DEFAULT_AS_OF


def _schedule(spark: SparkSession, root: str) -> DataFrame:
    return rp.instalment_dedup(Tables(spark, root).instalments)


def instalment_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One schedule row per order and period."""
    return _schedule(spark, root)


def overdue_days(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Whole days each instalment was or is late."""
    return rp.overdue_days(_schedule(spark, root), as_of).select("order_id", "sort", "days_late", "is_overdue")


def instalment_status(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Lateness and payment state of each instalment."""
    return rp.instalment_status(_schedule(spark, root), as_of).select(
        "order_id", "sort", "overdue", "payment", "state", "discount")


def first_overdue_date(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Each order's earliest overdue due date and overdue period count."""
    return rp.first_overdue(rp.overdue_days(_schedule(spark, root), as_of))


def never_overdue(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Orders with a schedule and no overdue instalment."""
    inst = Tables(spark, root).instalments
    late = rp.overdue_days(_schedule(spark, root), as_of).filter(F.col("is_overdue")).select("order_id")
    return inst.select("order_id").subtract(late)


def contract_snapshot(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """One representative instalment per order."""
    return rp.contract_snapshot(rp.overdue_days(_schedule(spark, root), as_of))


def paid_rent(spark: SparkSession, root: str) -> DataFrame:
    """Total paid and first-period rent per order."""
    return rp.paid_rent(_schedule(spark, root))


def collections_daily(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Amounts due and collected per due date."""
    return rp.collections_daily(_schedule(spark, root), as_of)


def instalment_pivot(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Wide ledger of twelve periods by eight fields per order."""
    t = Tables(spark, root)
    status = rp.instalment_status(rp.instalment_dedup(t.instalments), as_of)
    return rp.instalment_pivot(status, rp.order_pay_type(t.order_payments))


def _order_overdue(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    late = rp.overdue_days(_schedule(spark, root), as_of)
    return late.groupBy("order_id").agg(
        F.bool_or(F.coalesce(F.col("is_overdue"), F.lit(False))).alias("any_overdue"),
        F.max("days_late").alias("max_days_late"))


def overdue_by_vintage(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Share of contracts overdue by order month and channel."""
    m = model(spark, root)
    per_order = _order_overdue(spark, root, as_of)
    orders = m.latest.withColumnRenamed("id", "order_id").join(per_order, "order_id", "inner")
    g = orders.groupBy(F.date_format("create_time", "yyyy-MM").alias("vintage"), "channel").agg(
        F.count(F.lit(1)).alias("contracts"), F.count_if("any_overdue").alias("overdue_contracts"),
        F.avg(F.when(F.col("any_overdue"), F.col("max_days_late").cast("double"))).alias("mean_days_late"))
    return g.select("vintage", "channel", "contracts", "overdue_contracts",
                    ratio(F.col("overdue_contracts"), F.col("contracts")).alias("overdue_rate"), "mean_days_late")


def merchant_scorecard(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Per merchant over the whole period: volumes, application, shipment and overdue rates."""
    m = model(spark, root)
    orders = m.enriched.join(_order_overdue(spark, root, as_of), "order_id", "left")
    g = fn.merchant_counts(orders, ["merchant"], [F.count("any_overdue").alias("contracts"), F.count_if("any_overdue").alias("_over")])
    c = F.col
    return g.select(c("merchant").alias("merchant_name"), "orders", "applied", "shipped",
                    ratio(c("applied"), c("orders")).alias("apply_rate"),
                    ratio(c("shipped"), c("applied")).alias("ship_rate"),
                    c("contracts").cast("long").alias("contracts"),
                    ratio(c("_over"), c("contracts")).alias("overdue_rate"))


_CONTRACT = ("order_id", "order_number", "order_date", "status", "status_label", "merchant_name", "activity_name", "user_id", "true_name",
             "id_card_num", "mobile", "device_model", "colour", "storage", "go_express_date", "go_express_number",
             "delivery_detail_address", "all_money", "all_rental", "new_actual_money", "buy_service_product", "buyout_date", "notes",
             "first_overdue_due", "sort", "instalment_status", "refund_date", "money", "reality_refund_date", "real_pay_money", "pay_type",
             "days_late", "state", "discount")


def contract_wide(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The ledger's long form: one row per fulfilled order and instalment, with contract facts and payments.

    A fulfilled order without instalments keeps one row.
    """
    t = Tables(spark, root)
    orders = latest_orders(t.rental_orders).filter(F.col("status").isin(list(FULFILLED_STATUSES))).withColumnRenamed("id", "order_id")
    people = t.renters.select(F.col("id").alias("user_id"), "true_name", "id_card_num", "mobile")
    lines = first_lines(t.order_lines).select("order_id", "device_model", "colour", "storage", "new_actual_money")
    notes = note_summary(t.order_notes).select("order_id", F.col("notes_list").alias("notes"))
    pay = rp.order_pay_type(t.order_payments).withColumnRenamed("order_pay_type", "pay_type")
    schedule = rp.dated_schedule(t.instalments, as_of).withColumnRenamed("status", "instalment_status")
    facts = orders.join(people, "user_id", "left").withColumns({
        "order_date": F.to_date("create_time"), "status_label": codes.status_label(F.col("status")),
        "buyout_date": codes.buyout_date(F.col("has_actual"), F.col("update_time"))})
    for side in (lines, notes, pay, schedule):
        facts = facts.join(side, "order_id", "left")
    return facts.select(*_CONTRACT)


def delinquency_roll(spark: SparkSession, root: str, as_of: str = AS_OF, book: str | None = None) -> DataFrame:
    """How contracts move between lateness buckets from one month end to the next, from a stored month-end book.

    The book (a row per contract and month end) is written to the new folder ``book``, by default one in the session's shared work folder.
    """
    book = book or work_dir(spark, "month-end-book")
    dq.month_end_book(_schedule(spark, root), dt.date.fromisoformat(as_of[:10])).write.parquet(book)
    return dq.roll_rates(spark.read.parquet(book))


def rent_forecast(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Per month, the unpaid rent due in it and the rent that is expected to come in."""
    return fc.rent_forecast(_schedule(spark, root), dt.date.fromisoformat(as_of[:10]))


#: What the repayment score knows about an order before it ships.
SCORED_ATTRIBUTES = ["channel", "order_type", "gender", "age_decade", "device_model", "storage", "is_vip", "owes_rent"]


def repayment_score(spark: SparkSession, root: str, split: str = "2025-06-01", as_of: str = AS_OF, folder: str | None = None) -> DataFrame:
    """Probability that each order placed on or after ``split`` will be paid late, learned from the contracts before it.

    Two tables are written to the new folder ``folder``, by default one in the session's shared work folder: ``attributes`` of all
    orders, and the learned ``weights``, a row per attribute value.
    """
    folder = folder or work_dir(spark, "repayment-score")
    scored_orders(model(spark, root), as_of).write.parquet(f"{folder}/attributes")
    orders = spark.read.parquet(f"{folder}/attributes")
    newer = F.col("create_time") >= F.lit(dt.datetime.fromisoformat(split))
    weights = scoring.learn_weights(orders.where(~newer & F.col("late").isNotNull()), SCORED_ATTRIBUTES)
    weights.write.parquet(f"{folder}/weights")
    scored = scoring.late_probability(orders.where(newer), SCORED_ATTRIBUTES, spark.read.parquet(f"{folder}/weights"))
    return scored.select("order_id", "probability")


def scored_orders(m: OrderModel, as_of: str = AS_OF, late_days: int = 30, periods: int = 3) -> DataFrame:
    """Applied orders with the attributes that the score uses, as text, and whether they were paid ``late``.

    Late means more than ``late_days`` days in any of the first ``periods`` instalments; it is NULL for orders without instalments.
    """
    c = F.col
    schedule = rp.instalment_dedup(m.t.instalments)
    outcome = rp.overdue_days(schedule, as_of).groupBy("order_id").agg(
        F.count_if(c("sort").between(1, periods) & (c("days_late") > late_days)).alias("late_periods"))
    people = m.t.renters.select(c("id").alias("user_id"), c("id_card_num").alias("person"))
    placed = m.latest.select(c("id").alias("order_id"), "user_id", "create_time").join(people, "user_id", "left")
    history = applicant_history(placed, schedule).select("order_id", (c("overdue_instalments") > 0).cast("string").alias("owes_rent"))
    orders = m.kept.where(~c("status").isin(list(NOT_APPLIED_STATUSES))).withColumnRenamed("id", "order_id")
    for side in (m.risk.select("order_id", "is_vip"), history, outcome):
        orders = orders.join(side, "order_id", "left")
    return orders.withColumns({
        "gender": identity.gender(c("id_card_num")), "age_decade": F.floor(identity.age_at(c("id_card_num"), c("create_time")) / 10).cast("string"),
    }).select("order_id", "create_time", *SCORED_ATTRIBUTES, (c("late_periods") > 0).alias("late"))


def rule_coverage(spark: SparkSession, root: str, as_of: str = AS_OF, late_days: int = 30) -> DataFrame:
    """Which few reject rules flag most of the customers who later pay late, each counted once."""
    return rank_rules(flagged_contracts(model(spark, root), as_of, late_days))


def flagged_contracts(m: OrderModel, as_of: str = AS_OF, late_days: int = 30) -> DataFrame:
    """Kept orders with instalments: whether any was over ``late_days`` days ``late``, and the ``rules`` that their risk decision names."""
    late = rp.overdue_days(rp.instalment_dedup(m.t.instalments), as_of).groupBy("order_id").agg(
        (F.count_if(F.col("days_late") > late_days) > 0).alias("late"))
    named = F.transform("rejected_list", lambda rule: F.regexp_replace(rule, r"(?U)^\s+|\s+$", ""))
    rules = m.risk.select("order_id", F.filter(named, lambda rule: rule != "").alias("rules"))
    return m.kept.select(F.col("id").alias("order_id")).join(late, "order_id").join(rules, "order_id", "left")


def contract_ledger(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """One row per fulfilled order: contract facts, its representative instalment and the wide ledger."""
    m = model(spark, root)
    t = m.t
    orders = m.latest.filter(F.col("status").isin(list(FULFILLED_STATUSES))).withColumnRenamed("id", "order_id")
    people = t.renters.select(F.col("id").alias("user_id"), "true_name", "id_card_num", "mobile")
    lines = first_lines(t.order_lines).select("order_id", "product_name", "device_model", "colour", "storage",
                                              "term", "new_actual_money")
    schedule = rp.instalment_dedup(t.instalments)
    late = rp.overdue_days(schedule, as_of)
    snap = rp.contract_snapshot(late).select(
        "order_id", F.col("sort").alias("snapshot_period"), F.col("refund_date").alias("snapshot_due_date"),
        F.col("days_late").alias("snapshot_days_late"), "is_overdue")
    first = rp.first_overdue(late)
    wide = rp.instalment_pivot(rp.instalment_status(schedule, as_of), rp.order_pay_type(t.order_payments))
    facts = orders.join(people, "user_id", "left").join(lines, "order_id", "left").select(
        "order_id", "order_number", "create_time", "status", codes.status_label(F.col("status")).alias("status_label"),
        "channel", F.regexp_replace("merchant_name", r"(?U)^\s+|\s+$", "").alias("merchant_name"),
        "true_name", "id_card_num", "mobile",
        identity.age_at(F.col("id_card_num"), F.col("create_time")).alias("age"),
        identity.gender(F.col("id_card_num")).alias("gender"),
        "product_name", "device_model", "colour", "storage", "term", "all_money", "all_rental", "all_deposit",
        "purchase_amount", F.col("new_actual_money").alias("buyout_price"),
        codes.buyout_label(F.col("has_actual")).alias("buyout_label"),
        codes.buyout_date(F.col("has_actual"), F.col("update_time")).alias("buyout_date"),
        "go_express_date", "go_express_number",
        F.concat("delivery_province_name", "delivery_city_name", "delivery_county_name",
                 "delivery_detail_address").alias("address"))
    return (facts.join(snap, "order_id", "left").join(first, "order_id", "left")
            .join(wide, "order_id", "left"))
