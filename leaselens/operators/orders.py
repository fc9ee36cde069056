"""Preparing rental orders: latest versions, channels, risk fields, notes and scope.

All steps are narrow projections or single-key aggregations, so the order
table is shuffled by ``id`` once and every side table is reduced to one row per
order before it meets the orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaselens.config import DEFAULT_POLICY, STATUS_PRIORITY, Policy
from leaselens.functions.codes import _lookup
from leaselens.functions.json import (DECISION_SCHEMA, KV_LIST_SCHEMA, RISK_SCHEMA, first_value,
                                      parse_valid)
from leaselens.functions.text import contains_any, device_model, text_after_marker
from leaselens.operators.rows import first_per_key, latest_per_key


def latest_orders(rental_orders: DataFrame) -> DataFrame:
    """One row per order id: the version with the greatest ``update_time``.

    Versions equal in id and update time are copies, so the remaining columns
    only make the pick reproducible.
    """
    return latest_per_key(rental_orders, ["id"], "update_time", "order_number", "status")


# ---------------------------------------------------------------- channels

def channel_attribution(source: Column, activity: Column, order_method: Column, type_id: Column,
                        order_type: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Sales channel by eleven ordered rules; the first match wins and NULL never matches."""
    def has(col: Column, text: str) -> Column:
        return F.coalesce(col.contains(text), F.lit(False))

    def eq(col: Column, value) -> Column:
        return F.coalesce(col == F.lit(value), F.lit(False))

    def among(col: Column, values) -> Column:
        return F.coalesce(col.isin(list(values)), F.lit(False))

    zfb = eq(order_type, "ZFB_ORDER")
    chain = F.when((among(type_id, (2, 3, 80)) & zfb) | eq(order_method, 1), F.lit("芝麻租物"))
    chain = chain.when(eq(order_type, "DY_ORDER"), F.lit("抖音渠道"))
    chain = chain.when(among(type_id, (48, 81)) & zfb & ~has(source, "灯火联投测试"), F.lit("搜索渠道"))
    if not policy.legacy:
        other_type = order_type.isNotNull() & ~among(order_type, ("ZFB_ORDER", "WEIBO_ORDER"))
        chain = chain.when(among(type_id, (48, 81)) & other_type, F.concat(source, order_type))
    chain = chain.when(eq(order_type, "JD_ORDER"), F.lit("京东渠道"))
    if not policy.legacy:
        chain = chain.when(eq(order_type, "WEIBO_ORDER"), F.lit("新浪微博"))
    chain = chain.when(has(source, "支付宝直播") | has(activity, "支付宝直播"), F.lit("支付宝直播"))
    chain = chain.when(has(source, "直播"), F.lit("CPS直播"))
    chain = chain.when(has(source, "繁星"), F.lit("繁星"))
    chain = chain.when(has(activity, "生活号"), F.lit("生活号"))
    chain = chain.when(has(activity, "群"), F.lit("支付宝社群"))
    return chain.otherwise(source)


def with_channel(orders: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``source_channel`` (raw scene, unknown when NULL) and the attributed ``channel``."""
    source = F.coalesce(F.col("channel"), F.lit(policy.unknown_source))
    return (orders.withColumn("source_channel", source)
            .withColumn("scene", F.col("channel"))
            .withColumn("channel", channel_attribution(
                F.col("source_channel"), F.col("activity_name"), F.col("order_method"),
                F.col("channel_type_id"), F.col("order_type"), policy)))


def channel_class(activity: Column, channel: Column) -> Column:
    """Coarse class from campaign and channel names."""
    def has(col: Column, text: str) -> Column:
        return F.coalesce(col.contains(text), F.lit(False))

    return (F.when(has(activity, "租物") | has(activity, "芝麻") | has(channel, "租物") | has(channel, "芝麻"),
                   F.lit("芝麻租物"))
            .when(has(activity, "抖音"), F.lit("抖音渠道"))
            .when(has(channel, "搜索"), F.lit("搜索渠道"))
            .otherwise(F.lit("其他渠道")))


# ---------------------------------------------------------------- risk decisions

def risk_fields(order_risk: DataFrame) -> DataFrame:
    """One row per order: fields of its latest risk decision as text.

    ``rejected`` is the rule list joined by ',' ('' for an empty list), and
    ``decision_time`` is the time of that decision.
    """
    latest = latest_per_key(order_risk, ["order_id"], "update_time", "decision_result", "risk")
    decision = parse_valid(F.col("decision_result"), DECISION_SCHEMA)
    risk = parse_valid(F.col("risk"), RISK_SCHEMA)
    parsed = latest.select("order_id", F.col("update_time").alias("decision_time"),
                           decision.alias("d"), risk.alias("r"))
    return parsed.select(
        "order_id",
        F.col("d.traceid").alias("trace_id"),
        F.array_join(F.col("d.rejected"), ",").alias("rejected"),
        F.col("d.rejected").alias("rejected_list"),
        F.col("d.result").alias("result"),
        F.col("d.tips").alias("tips"),
        F.col("d.queue_verify_type").alias("qvt_result"),
        F.col("r.is_vip").alias("is_vip"),
        F.col("r.status").alias("status_result"),
        F.col("r.queue_verify_type").alias("qvt_risk"),
        "decision_time",
    )


def rejected_reasons(order_risk: DataFrame) -> DataFrame:
    """Every element of every decision's rejected list, trimmed: (order_id, update_time, reason)."""
    decision = parse_valid(F.col("decision_result"), DECISION_SCHEMA)
    return (order_risk.select("order_id", "update_time", F.explode(decision.getField("rejected")).alias("reason"))
            .filter(F.col("reason").isNotNull())
            .withColumn("reason", F.regexp_replace("reason", r"(?U)^\s+|\s+$", "")))


# ---------------------------------------------------------------- notes

def note_summary(order_notes: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per order: its notes in ``seq`` order, reason texts and the fake-order mark.

    ``notes_text`` joins the notes with no separator, the way the business
    reads one order's note trail; ``notes_list`` keeps them as an array.
    """
    grouped = order_notes.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "describes"))).alias("_notes"),
        F.count(F.lit(1)).alias("note_count"),
    )
    texts = F.transform(F.col("_notes"), lambda n: n.getField("describes"))
    joined = F.array_join(texts, "")
    out = grouped.select(
        "order_id", "note_count",
        texts.alias("notes_list"),
        F.when(F.size(F.filter(texts, lambda t: t.isNotNull())) > 0, joined).alias("notes_text"),
    )
    return out.select(
        "*",
        text_after_marker(F.col("notes_text"), policy.cancel_marker).alias("cancel_reason"),
        text_after_marker(F.col("notes_text"), policy.manual_marker).alias("manual_reason"),
        text_after_marker(F.col("notes_text"), policy.unreachable_marker).alias("unreachable_reason"),
        F.exists("notes_list", lambda t: F.coalesce(t.contains(policy.fake_order_marker), F.lit(False)))
        .alias("fake_order"),
    )


# ---------------------------------------------------------------- order lines

def line_attributes(order_lines: DataFrame) -> DataFrame:
    """Per order line: colour, storage and rental term from its key/value list."""
    parsed = order_lines.withColumn("_kv", parse_valid(F.col("sku_attributes"), KV_LIST_SCHEMA))
    return parsed.select(
        "seq", "order_id", "product_name", "sku_attributes", "new_actual_money",
        first_value(F.col("_kv"), "颜色").alias("colour"),
        first_value(F.col("_kv"), "内存").alias("storage"),
        first_value(F.col("_kv"), "租赁时长").alias("term"),
    )


def first_lines(order_lines: DataFrame) -> DataFrame:
    """Per order: its first line (smallest seq) with attributes, and whether any line has SKU attributes.

    One aggregate per order: the first line is the ``min_by`` of the line
    struct over ``seq``, so the lines are shuffled once.
    """
    line = F.struct("seq", "product_name", "sku_attributes", "new_actual_money")
    per_order = order_lines.groupBy("order_id").agg(
        F.min_by(line, F.col("seq")).alias("_l"),
        F.bool_or(F.col("sku_attributes").isNotNull()).alias("has_sku"))
    kv = parse_valid(F.col("_l.sku_attributes"), KV_LIST_SCHEMA)
    parsed = per_order.select("order_id", "has_sku", "_l", kv.alias("_kv"))
    return parsed.select(
        "order_id", F.col("_l.seq").alias("line_seq"), F.col("_l.product_name").alias("product_name"),
        F.col("_l.sku_attributes").alias("sku_attributes"), F.col("_l.new_actual_money").alias("new_actual_money"),
        first_value(F.col("_kv"), "颜色").alias("colour"), first_value(F.col("_kv"), "内存").alias("storage"),
        first_value(F.col("_kv"), "租赁时长").alias("term"),
        device_model(F.col("_l.product_name")).alias("device_model"), "has_sku")


# ---------------------------------------------------------------- scope and deduplication

def real_orders(latest: DataFrame, renters: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Orders with a mobile, outside internal test campaigns, with their renter, who has a name and is no member of staff."""
    people = renters.select(F.col("id").alias("user_id"), "true_name", "id_card_num", "mobile")
    orders = latest.filter(F.col("user_mobile").isNotNull()
                           & ~F.coalesce(F.col("activity_type") == policy.test_activity_type, F.lit(False)))
    return orders.join(people, "user_id", "inner").filter(
        F.col("true_name").isNotNull() & ~F.col("true_name").isin(list(policy.staff_names)))


def scope_orders(latest: DataFrame, renters: DataFrame, lines: DataFrame, notes: DataFrame,
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Keep complete, real orders: a mobile, SKU attributes, a real renter with an id number,
    no internal test campaign, a known status and no fake-order note.

    ``lines`` and ``notes`` are the per-order summaries (``first_lines``,
    ``note_summary``); their columns are carried along so later steps do not
    join them again.  They come first: the latest versions are already dealt out
    by order, so only the join with the renters shuffles the orders.
    """
    known = latest.filter(F.col("status").isin(list(policy.valid_statuses))).withColumnRenamed("id", "order_id")
    complete = (known.join(lines.filter(F.col("has_sku")), "order_id", "inner")
                .join(notes, "order_id", "left")
                .filter(~F.coalesce(F.col("fake_order"), F.lit(False))))
    return real_orders(complete, renters, policy).filter(F.col("id_card_num").isNotNull()).withColumnRenamed("order_id", "id")


def status_priority(status: Column) -> Column:
    return F.try_element_at(_lookup(STATUS_PRIORITY), status)


def dedup_person_day(scoped: DataFrame) -> DataFrame:
    """One order per renter's name and id number, the order's mobile and its date: unranked statuses win,
    then the higher status priority, then the higher id."""
    prio = status_priority(F.col("status"))
    order = [F.when(prio.isNull(), 1).otherwise(0).desc(), prio.desc_nulls_last(), F.col("id").desc()]
    keyed = scoped.withColumn("order_date", F.to_date("create_time"))
    return first_per_key(keyed, ["true_name", "user_mobile", "id_card_num", "order_date"], order)
