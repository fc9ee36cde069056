"""Review outcome of an order and the funnel stage flags derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaselens.config import (DEFAULT_POLICY, FULFILLED_STATUSES, NOT_APPLIED_STATUSES, SHIP_BLOCKING_STATES,
                              SHIPPED_STATE_STATUSES, Policy)
from leaselens.functions.json import status_text
from leaselens.functions.text import contains_any, equals_any
from leaselens.operators.rows import latest_per_key


def latest_auto_verdicts(auto_verdicts: DataFrame) -> DataFrame:
    """Newest automatic verdict per trace id: (trace_id, status_r)."""
    latest = latest_per_key(auto_verdicts.filter(F.col("trace_id").isNotNull()), ["trace_id"], "time", "seq")
    return latest.select("trace_id", status_text(F.col("data")).alias("status_r"))


def latest_exam_by_trace(risk_exams: DataFrame) -> DataFrame:
    """Newest pre-shipping exam per trace id: (trace_id, status_re)."""
    exams = risk_exams.filter(F.col("risk_trace_id").isNotNull())
    latest = latest_per_key(exams, ["risk_trace_id"], "time", "seq")
    return latest.select(F.col("risk_trace_id").alias("trace_id"), status_text(F.col("data")).alias("status_re"))


def latest_platform_verdicts(platform_verdicts: DataFrame) -> DataFrame:
    """Newest platform verdict per order: (order_id, seq, time, verdict_date, status)."""
    latest = latest_per_key(platform_verdicts, ["order_id"], "time", "seq")
    return latest.select("order_id", "seq", "time", F.to_date("time").alias("verdict_date"),
                         status_text(F.col("result")).alias("status"))


def applied(status: Column) -> Column:
    return ~status.isin(list(NOT_APPLIED_STATUSES))


def pre_block_hit(result: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    return contains_any(result, policy.pre_block_contains) | equals_any(result, policy.pre_block_equals)


def _is_one(col: Column) -> Column:
    return F.coalesce(col == F.lit("1"), F.lit(False))


def _not_blank(col: Column) -> Column:
    return F.coalesce(col != F.lit(""), F.lit(False))


def review_state(status: Column, rejected: Column, result: Column, status_r: Column, status_re: Column,
                 status_ra: Column, manual_reason: Column, cancel_reason: Column, unreachable_reason: Column,
                 policy: Policy = DEFAULT_POLICY) -> Column:
    """The review outcome; the first matching rule wins.

    Reasons are already stripped, so "blank" means ''.  The legacy order tests
    the pre-ship reject after the note reasons and accepts blank reasons.
    """
    auto_hit = _is_one(status_r)
    preship_hit = _is_one(status_re) | _is_one(status_ra)
    not_applied = F.coalesce(status.isin(list(NOT_APPLIED_STATUSES)), F.lit(False))
    state = (F.when(not_applied & pre_block_hit(result, policy), F.lit("pre_blocked"))
             .when(not_applied & rejected.isNull(), F.lit("not_applied"))
             .when(not_applied, F.lit("pre_cancelled"))
             .when(auto_hit, F.lit("auto_reject")))
    if policy.legacy:
        state = (state.when(manual_reason.isNotNull() & (status == 10), F.lit("manual_reject"))
                 .when(cancel_reason.isNotNull(), F.lit("cancelled"))
                 .when(unreachable_reason.isNotNull(), F.lit("unreachable"))
                 .when(preship_hit, F.lit("preship_reject")))
    else:
        state = (state.when(preship_hit, F.lit("preship_reject"))
                 .when(manual_reason.isNotNull() & (status == 10), F.lit("manual_reject"))
                 .when(_not_blank(cancel_reason), F.lit("cancelled"))
                 .when(_not_blank(unreachable_reason), F.lit("unreachable")))
    return (state.when(status == 12, F.lit("pending"))
            .when(status.isin(list(SHIPPED_STATE_STATUSES)), F.lit("shipped"))
            .otherwise(F.concat(F.lit("status_"), status.cast("string"))))


def with_stage_flags(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the overlapping funnel flags of each order from its status and review state."""
    state = F.col("review_state")
    is_applied = applied(F.col("status"))
    shipped = F.col("status").isin(list(FULFILLED_STATUSES)) & ~state.isin(list(SHIP_BLOCKING_STATES))
    auto_reject = (state == "auto_reject") & ~shipped
    auto_pass = is_applied & ~auto_reject
    risk_pass = auto_pass & (state != "manual_reject")
    preship = state == "preship_reject"
    if policy.legacy:
        preship = preship & ~shipped
    return df.withColumns({
        "f_applied": is_applied,
        "f_shipped": shipped,
        "f_auto_reject": auto_reject,
        "f_auto_pass": auto_pass,
        "f_risk_pass": risk_pass,
        "f_pre_blocked": state == "pre_blocked",
        "f_pre_cancelled": state == "pre_cancelled",
        "f_manual_reject": state == "manual_reject",
        "f_cancelled": state == "cancelled",
        "f_unreachable": state == "unreachable",
        "f_pending": state == "pending",
        "f_preship_reject": preship,
        "f_refunded": risk_pass & (state == "status_10"),
    })
