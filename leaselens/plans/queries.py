"""Named reports: each takes a SparkSession and a snapshot folder and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Each builds one
lazy plan over the extracts under ``root``; parameters have business
defaults and can be overridden by keyword.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.config import DEFAULT_POLICY, FULFILLED_STATUSES, LEGACY_POLICY, NOT_APPLIED_STATUSES, Policy
from leaselens.functions import codes, identity
from leaselens.functions.json import KV_LIST_SCHEMA, first_value, parse_valid, status_text
from leaselens.functions.numbers import percent_text, ratio
from leaselens.functions.text import contains_any, device_model, ustrip
from leaselens.operators import applicants
from leaselens.operators import funnel as fn
from leaselens.operators import orders as ops
from leaselens.operators import review
from leaselens.operators.ownership import with_ownership
from leaselens.operators.repayment import instalment_dedup
from leaselens.operators.rows import first_per_key, latest_per_key
from leaselens.plans.facts import OrderModel
from leaselens.sources.tables import Tables


def model(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> OrderModel:
    return OrderModel(Tables(spark, root), policy)


# ------------------------------------------------------------------ order preparation

def order_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Scoped, deduplicated orders: one per person and day."""
    kept = model(spark, root).kept
    return kept.select(F.col("id").alias("order_id"), "user_id", "order_date", "status")


def channel_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Attributed sales channel of every order's latest version."""
    return model(spark, root).latest.select(F.col("id").alias("order_id"), "channel")


def channel_class(spark: SparkSession, root: str) -> DataFrame:
    """Coarse channel class of every order's latest version."""
    latest = ops.latest_orders(Tables(spark, root).rental_orders)
    return latest.select(F.col("id").alias("order_id"),
                         ops.channel_class(F.col("activity_name"), F.col("channel")).alias("channel_class"))


def risk_json_fields(spark: SparkSession, root: str) -> DataFrame:
    """Fields of each order's latest risk decision as text."""
    return ops.risk_fields(Tables(spark, root).order_risk).drop("decision_time", "rejected_list")


def note_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Cancel, manual-reject and unreachable reasons from each order's notes."""
    return ops.note_summary(Tables(spark, root).order_notes).select(
        "order_id", "cancel_reason", "manual_reason", "unreachable_reason")


def sku_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Colour, storage and rental term of each order line."""
    return ops.line_attributes(Tables(spark, root).order_lines).select("seq", "order_id", "colour", "storage", "term")


def decode_codes(spark: SparkSession, root: str) -> DataFrame:
    """Readable status and buyout labels of every order's latest version."""
    latest = ops.latest_orders(Tables(spark, root).rental_orders)
    return latest.select(F.col("id").alias("order_id"),
                         codes.status_label(F.col("status")).alias("status_label"),
                         codes.buyout_label(F.col("has_actual")).alias("buyout_label"),
                         codes.buyout_date(F.col("has_actual"), F.col("update_time")).alias("buyout_date"))


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """Renter age at order time and gender from the id number."""
    t = Tables(spark, root)
    latest = ops.latest_orders(t.rental_orders).select("id", "user_id", "create_time")
    people = t.renters.select(F.col("id").alias("user_id"), "id_card_num")
    joined = latest.join(people, "user_id", "left")
    return joined.select(F.col("id").alias("order_id"),
                         identity.age_at(F.col("id_card_num"), F.col("create_time")).alias("age"),
                         identity.gender(F.col("id_card_num")).alias("gender"))


def hash_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """MD5 match keys of renters' mobile and id numbers."""
    return Tables(spark, root).renters.select(
        "id", identity.md5_hex(F.col("mobile")).alias("mobile_md5"),
        identity.md5_hex(F.col("id_card_num")).alias("id_card_md5"))


def device_model_mix(spark: SparkSession, root: str) -> DataFrame:
    """Order lines by device model, storage and condition."""
    lines = ops.line_attributes(Tables(spark, root).order_lines)
    second_hand = contains_any(F.col("product_name"), DEFAULT_POLICY.second_hand_marks)
    return (lines.select(device_model(F.col("product_name")).alias("device_model"), "storage",
                         second_hand.alias("second_hand"), "order_id")
            .groupBy("device_model", "storage", "second_hand")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders")))


def business_day_orders(spark: SparkSession, root: str, day: str = "2025-06-04") -> DataFrame:
    """Orders of the business day ending at 18:00 on ``day``, both ends included."""
    start, end = _business_day_bounds(day)
    latest = model(spark, root).latest
    return (latest.filter(F.col("create_time").between(F.lit(start), F.lit(end)))
            .select(F.col("id").alias("order_id"), "create_time", "channel"))


_WIDE = ("order_id", "order_number", "create_time", "order_date", "status", "status_label", "user_id", "user_mobile", "true_name",
         "id_card_num", "channel", "channel_type_id", "activity_id", "activity_name", "activity_type", "merchant_id", "merchant_name",
         "order_method", "order_type", "purchase_amount", "all_deposit", "all_rental", "product_name", "sku_attributes",
         "new_actual_money", "device_model", "notes", "trace_id", "rejected", "result", "tips", "qvt_result", "is_vip",
         "status_result", "qvt_risk", "risk_time", "transfer_reason")


def order_wide(spark: SparkSession, root: str) -> DataFrame:
    """Every real order with its receivables, renter, first line, notes, risk decision and transfer, for ad-hoc reports."""
    return model(spark, root).wide.select(*_WIDE)


def applicant_history(spark: SparkSession, root: str) -> DataFrame:
    """What was known about each applicant when an order was placed: earlier orders, frequency limits and overdue rent."""
    t = Tables(spark, root)
    people = t.renters.select(F.col("id").alias("user_id"), F.col("id_card_num").alias("person"))
    orders = ops.latest_orders(t.rental_orders).select(F.col("id").alias("order_id"), "user_id", "create_time")
    return applicants.applicant_history(orders.join(people, "user_id", "left"), instalment_dedup(t.instalments))


def _business_day_bounds(day: str):
    d = dt.date.fromisoformat(day)
    end = dt.datetime.combine(d, dt.time(18, 0))
    return end - dt.timedelta(days=1), end


def latest_verdict_per_order(spark: SparkSession, root: str) -> DataFrame:
    """Newest platform verdict of each order."""
    return review.latest_platform_verdicts(Tables(spark, root).platform_verdicts)


def order_notes_agg(spark: SparkSession, root: str) -> DataFrame:
    """Each order's notes as one JSON array in seq order (NULL notes kept as JSON null)."""
    notes = Tables(spark, root).order_notes
    grouped = notes.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "describes"))).alias("_n"),
        F.count(F.lit(1)).alias("note_count"))
    as_json = F.to_json(F.transform(F.col("_n"), lambda n: n.getField("describes")))
    return grouped.select("order_id", as_json.alias("notes"), "note_count")


def review_state(spark: SparkSession, root: str) -> DataFrame:
    """Review outcome of each kept order."""
    return model(spark, root).enriched.select("order_id", F.col("f_applied").alias("applied"), "review_state")


def own_orders(spark: SparkSession, root: str) -> DataFrame:
    """Own, transferred, recovered and excluded marks of each kept order."""
    return model(spark, root).decided.select("order_id", "excluded", "transferred", "recovered", "is_own")


def asof_risk_exam(spark: SparkSession, root: str) -> DataFrame:
    """Each transferred order's latest risk exam strictly before its risk decision."""
    exams = model(spark, root).transfer_exams
    return exams.select("order_id", "exam_seq", "exam_time", F.col("exam_rejected").alias("rejected"))


def orders_not_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Transferred orders whose as-of exam did not reject them."""
    return model(spark, root).transfer_exams.filter(~F.col("exam_rejected")).select("order_id", "merchant_name")


def transfer_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Transferred orders per day and channel split into pre-ship, automatic and manual rejects."""
    tc = model(spark, root).transfer_classes
    g = tc.groupBy("order_date", "channel").agg(
        F.count_if("c_pre").alias("t_pre"), F.count_if("c_auto").alias("t_auto"),
        F.count_if("c_man").alias("t_man"),
        F.count_distinct(F.when(~F.col("c_pre"), F.col("order_id"))).alias("_rest"))
    return (g.filter(F.col("_rest") > 0)
            .select("order_date", "channel", "t_pre", "t_auto", "t_man", (F.col("_rest") + F.col("t_pre")).alias("total")))


def recovered_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Orders taken back by second-chance strategies per day and channel."""
    rc = model(spark, root).recovered_classes
    return rc.groupBy("order_date", "channel").agg(
        F.count_if("c_r_auto").alias("r_auto"), F.count_if("c_r_pre").alias("r_pre"),
        F.count_if("c_r_ship").alias("r_ship"))


# ------------------------------------------------------------------ funnels

def funnel(spark: SparkSession, root: str) -> DataFrame:
    """Flagship daily funnel per channel with fourteen rates."""
    return fn.funnel(model(spark, root).fact, ["order_date", "channel"], "current")


def funnel_inclusive(spark: SparkSession, root: str) -> DataFrame:
    """Daily channel funnel with shipments over all orders and pre-ship rejects kept at their stage."""
    return fn.funnel(model(spark, root).inclusive_fact, ["order_date", "channel"], "inclusive")


def funnel_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Daily channel funnel under the older lists and stage attribution."""
    return fn.funnel(model(spark, root, LEGACY_POLICY).inclusive_fact, ["order_date", "channel"], "legacy")


def intraday_funnel(spark: SparkSession, root: str, cutoff_hour: int = 23) -> DataFrame:
    """Daily funnel of the orders created up to ``cutoff_hour``."""
    return fn.intraday_funnel(model(spark, root).fact, cutoff_hour)


def product_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Funnel per device model and storage."""
    return fn.product_funnel(model(spark, root).enriched)


def merchant_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Funnel per merchant and day over all of the merchant's orders."""
    return fn.merchant_funnel(model(spark, root).enriched)


def channel_traffic_funnel(spark: SparkSession, root: str, channel: str = "京东渠道") -> DataFrame:
    """One channel's daily funnel with visitor traffic."""
    return traffic_funnel(model(spark, root), channel)


def traffic_funnel(m: OrderModel, channel: str) -> DataFrame:
    """Orders are counted once, by day and scene; visitors join the counts, which are then summed by day."""
    traffic = (m.t.channel_traffic.dropDuplicates(["scene", "day"])
               .select("scene", F.to_date("day").alias("order_date"),
                       F.when(F.col("uv_count") == 0, F.col("new_uv_count")).otherwise(F.col("uv_count")).alias("uv")))
    groups = ["order_date", "channel", "scene"]
    counts = fn.raw_stage_counts(m.fact.filter(~F.col("excluded") & (F.col("channel") == channel)), groups)
    visited = F.when(F.col("uv").isNotNull(), F.col("orders")).otherwise(0)
    daily = counts.join(traffic, ["scene", "order_date"], "left").groupBy("order_date").agg(
        *[F.sum(c).alias(c) for c in counts.columns if c not in groups], F.sum(visited).alias("visited"), F.sum("uv").alias("uv_total"))
    rows = fn.funnel_of_counts(fn.with_transfer_rule(daily), ["order_date", "visited", "uv_total"])
    return rows.select("order_date", "orders", "applied", "shipped", "ship_rate", F.col("visited").alias("uv"), "uv_total")


def model_summary(spark: SparkSession, root: str, channel: str = "京东渠道",
                  start: str | None = None, end: str | None = None) -> DataFrame:
    """Count and mean rent and deposit per device model of one channel's shipped own orders."""
    f = model(spark, root).enriched
    f = f.filter(F.col("is_own") & F.col("f_shipped") & (F.col("channel") == channel)
                 & (F.col("purchase_amount") > 0))
    if start:
        f = f.filter(F.col("order_date") >= F.lit(start).cast("date"))
    if end:
        f = f.filter(F.col("order_date") <= F.lit(end).cast("date"))
    return f.groupBy("device_model").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("all_rental").cast("double")).alias("mean_rent"),
        F.avg(F.col("all_deposit").cast("double")).alias("mean_deposit"))


def percent_format(spark: SparkSession, root: str) -> DataFrame:
    """Display text of the apply and ship rates of each funnel row."""
    rows = funnel(spark, root)
    return rows.select("order_date", "channel",
                       percent_text(F.col("applied"), F.col("orders")).alias("apply_text"),
                       percent_text(F.col("shipped"), F.col("applied")).alias("ship_text"))


# ------------------------------------------------------------------ pre-authorisation and review cohorts

def _preauth_people(orders: DataFrame) -> DataFrame:
    # All NULL id numbers together count as one person.
    return orders.groupBy("order_date").agg(
        (F.count_distinct("id_card_num")
         + F.max(F.when(F.col("id_card_num").isNull(), 1).otherwise(0))).cast("long").alias("people"))


def preauth_started(spark: SparkSession, root: str) -> DataFrame:
    """People per day who started a credit pre-authorisation."""
    t = Tables(spark, root)
    latest = ops.latest_orders(t.rental_orders)
    preauth = t.order_payments.filter(F.col("pay_type") == "ZFBYSQ").select("order_id").distinct()
    risk = ops.risk_fields(t.order_risk).select("order_id", "result")
    people = t.renters.select(F.col("id").alias("user_id"), "id_card_num")
    orders = (latest.withColumnRenamed("id", "order_id").join(preauth, "order_id", "left_semi")
              .join(risk, "order_id", "left").join(people, "user_id", "left"))
    blocked = F.col("status").isin(list(NOT_APPLIED_STATUSES)) & review.pre_block_hit(F.col("result"))
    orders = orders.filter(~F.coalesce(blocked, F.lit(False))).withColumn("order_date", F.to_date("create_time"))
    return _preauth_people(orders)


def preauth_success(spark: SparkSession, root: str) -> DataFrame:
    """People per day whose pre-authorisation succeeded, beside those who started one."""
    t = Tables(spark, root)
    latest = ops.latest_orders(t.rental_orders)
    ok = t.order_payments.filter(
        (F.col("pay_type") == "ZFBYSQ") & (F.col("total_freeze_fund_amount") > 0)
        & F.col("trade_no").isNotNull() & (F.col("trade_no") != "") & F.col("status").isin(2, 5)
    ).select("order_id").distinct()
    people = t.renters.select(F.col("id").alias("user_id"), "id_card_num")
    orders = (latest.withColumnRenamed("id", "order_id").join(ok, "order_id", "left_semi")
              .join(people, "user_id", "left").withColumn("order_date", F.to_date("create_time")))
    succeeded = _preauth_people(orders).withColumnRenamed("people", "succeeded")
    started = preauth_started(spark, root).withColumnRenamed("people", "started")
    return (started.join(succeeded, "order_date", "left")
            .select("order_date", "started", "succeeded",
                    ratio(F.col("succeeded"), F.col("started")).alias("success_rate")))


def manual_review_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Orders reaching human review, counted by day and by merchant."""
    return review_cohort(model(spark, root))


def review_cohort(m: OrderModel) -> DataFrame:
    """Each person's first applied order of a day, where automatic review passed it on to people."""
    p = m.policy
    t = m.t
    latest = m.latest.filter(~F.col("status").isin(list(NOT_APPLIED_STATUSES)))
    people = t.renters.select(F.col("id").alias("user_id"), "id_card_num")
    firsts = (latest.join(people, "user_id", "left").withColumn("order_date", F.to_date("create_time")))
    firsts = first_per_key(firsts, ["id_card_num", "order_date"], [F.col("create_time").asc(), F.col("id").asc()])
    reasons = m.notes.select("order_id", "manual_reason", "cancel_reason", "unreachable_reason")
    # Deduplication may keep another order of the same day, so the state is worked out for these orders themselves.
    cohort = with_ownership(m.reviewed(firsts.withColumnRenamed("id", "order_id").join(reasons, "order_id", "left")), p)
    cohort = cohort.filter(
        ~F.col("excluded")
        & ~F.coalesce(F.col("review_state").isin("pre_blocked", "auto_reject"), F.lit(False))
        & F.coalesce(F.col("is_vip") == "0", F.lit(False))
        & F.coalesce(F.col("status_result") == "0", F.lit(False))
        & ~contains_any(F.col("tips"), [p.lock_on_ship_tip])
        & F.col("is_own"))
    by_day = cohort.groupBy("order_date").agg(F.count(F.lit(1)).alias("orders")).select(
        F.lit("day").alias("grouping"), "order_date", F.lit(None).cast("string").alias("merchant_name"), "orders")
    by_merchant = cohort.groupBy("merchant").agg(F.count(F.lit(1)).alias("orders")).select(
        F.lit("merchant").alias("grouping"), F.lit(None).cast("date").alias("order_date"),
        F.col("merchant").alias("merchant_name"), "orders")
    return by_day.unionByName(by_merchant)


def review_exempt_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily applied and shipped counts by review-exempt segment, overall and in the Zhima channel."""
    m = model(spark, root)
    f = m.enriched.filter(~F.col("excluded"))
    exempt = F.coalesce((F.col("is_vip") == "1") & (F.col("status_result") == "0"), F.lit(False))
    zm = F.col("channel") == m.policy.zhima_channel
    a, s = F.col("f_applied"), F.col("f_shipped")
    return f.groupBy("order_date").agg(
        F.count_if(a).alias("applied_all"), F.count_if(a & exempt).alias("applied_exempt"),
        F.count_if(s).alias("shipped_all"), F.count_if(s & exempt).alias("shipped_exempt"),
        F.count_if(a & zm).alias("zm_applied_all"), F.count_if(a & exempt & zm).alias("zm_applied_exempt"),
        F.count_if(s & zm).alias("zm_shipped_all"), F.count_if(s & exempt & zm).alias("zm_shipped_exempt"))


# ------------------------------------------------------------------ restriction to a supplied list

def orders_in_list(latest: DataFrame, numbers: DataFrame, column: str = "order_number") -> DataFrame:
    """Latest versions whose order number is in ``numbers`` (a one-column DataFrame), one row per id.

    A semi-join, so repeats in the list and numbers not found add nothing.
    """
    wanted = numbers.select(F.col(column).alias("order_number")).filter(F.col("order_number").isNotNull())
    return latest.join(wanted, "order_number", "left_semi").select("id", "order_number", "status")


def order_scope(spark: SparkSession, root: str) -> DataFrame:
    """Complete, real orders before deduplication: latest version with a mobile, SKU attributes, a real
    renter with an id number, no test campaign, a known status and no fake-order note."""
    return model(spark, root).scoped.select(F.col("id").alias("order_id"), "user_id", "create_time", "status",
                                            "channel")


_FLAGS = ("f_applied", "f_pre_blocked", "f_pre_cancelled", "f_auto_reject", "f_auto_pass", "f_risk_pass",
          "f_manual_reject", "f_preship_reject", "f_cancelled", "f_refunded", "f_unreachable", "f_pending",
          "f_shipped")


def funnel_flags(spark: SparkSession, root: str) -> DataFrame:
    """The overlapping 0/1 stage flags of every kept order, with its review state, ownership marks and condition."""
    m = model(spark, root)
    e = m.enriched.withColumn("second_hand", contains_any(F.col("product_name"), m.policy.second_hand_marks))
    return e.select("order_id", "order_date", "channel", "review_state",
                    *[F.col(c).cast("int").alias(c[2:]) for c in _FLAGS],
                    *[F.col(c).cast("int").alias(c) for c in ("excluded", "transferred", "recovered", "is_own", "second_hand")])


def risk_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Each kept order's automatic and pre-shipping verdict of its trace and its same-day platform verdict."""
    return model(spark, root).enriched.select("order_id", "trace_id", "status_r", "status_re", "status_ra")


def date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of each order's creation time (latest version): date, month, year-month, year, hour."""
    latest = model(spark, root).latest
    t = F.col("create_time")
    return latest.select(F.col("id").alias("order_id"), F.to_date(t).alias("order_date"), F.month(t).alias("month"),
                         F.date_format(t, "yyyy-MM").alias("year_month"), F.year(t).alias("year"),
                         F.hour(t).alias("hour"))
