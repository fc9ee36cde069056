"""Conversion funnels as single conditional aggregates.

Each funnel is one ``groupBy(...).agg(count_if(...), ...)`` over the order
fact: partial aggregation happens map-side, so a hot group (one merchant or
one day holding a large share of orders) is combined before the shuffle.
Transfer and recovery adjustments are columns of the same aggregate; the rule
that a group with only exam-rejected transfers loses its ``t_pre`` is a
condition on the aggregated counts.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaselens.functions.numbers import ratio

STAGES = ("pre_cancelled", "auto_reject", "auto_pass", "manual_reject", "risk_pass", "preship_reject",
          "cancelled", "unreachable", "pending", "shipped", "refunded")


def _ci(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def raw_stage_counts(fact: DataFrame, keys: Sequence[str], more: Sequence[Column] = ()) -> DataFrame:
    """Counts per group that can be summed further: totals over all orders, own-order stages, transfer and recovery classes.

    ``more`` adds aggregates of the same pass.
    """
    own = F.col("is_own")
    aggs = [
        F.count(F.lit(1)).alias("orders"),
        _ci(F.col("f_applied")).alias("applied"),
        _ci(F.col("f_pre_blocked")).alias("pre_blocked"),
        _ci(F.col("f_shipped")).alias("all_shipped"),
        _ci(own).alias("own_orders"),
    ]
    aggs += [_ci(own & F.col(f"f_{s}")).alias(f"own_{s}") for s in STAGES]
    aggs += [_ci(F.col(c)).alias(c[2:]) for c in ("c_pre", "c_auto", "c_man", "c_r_auto", "c_r_pre", "c_r_ship")]
    return fact.groupBy(*keys).agg(*aggs, *more)


def with_transfer_rule(counts: DataFrame) -> DataFrame:
    """Stage counts of final groups from their raw counts."""
    # A group whose transferred orders were all exam-rejected has no transfer row, so its t_pre is 0.
    return (counts.withColumnRenamed("pre", "t_pre_raw").withColumnRenamed("auto", "t_auto")
            .withColumnRenamed("man", "t_man").withColumnRenamed("r_auto", "r_auto")
            .withColumn("t_pre", F.when(F.col("t_auto") + F.col("t_man") > 0, F.col("t_pre_raw"))
                        .otherwise(F.lit(0).cast("long"))))


def stage_counts(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stage counts per group."""
    return with_transfer_rule(raw_stage_counts(fact, keys))


def with_rates(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Append the named rates of a frame of stage counts; NULL where the base is zero."""
    c = F.col
    formulas = {
        "block_rate": ratio(c("pre_blocked"), c("orders")),
        "pre_cancel_rate": ratio(c("pre_cancelled"), c("orders")),
        "apply_rate": ratio(c("applied"), c("orders")),
        "auto_reject_rate": ratio(c("auto_reject"), c("applied")),
        "risk_pass_rate": ratio(c("risk_pass"), c("applied")),
        "cancel_rate": ratio(c("cancelled"), c("applied")),
        "unreachable_rate": ratio(c("unreachable"), c("applied")),
        "manual_reject_rate": ratio(c("manual_reject"), c("applied")),
        "preship_reject_rate": ratio(c("preship_reject"), c("applied")),
        "ship_rate": ratio(c("shipped"), c("applied")),
        "order_ship_rate": ratio(c("shipped"), c("orders")),
        "review_conversion": ratio(c("shipped"), c("auto_pass")),
    }
    if "r_ship" in df.columns:
        formulas["ship_rate_with_recovered"] = ratio(c("shipped") + c("r_ship"), c("applied"))
        formulas["recovered_uplift"] = formulas["ship_rate_with_recovered"] - formulas["ship_rate"]
    return df.select(*df.columns, *[formulas[n].alias(n) for n in names])


RATES_14 = ("block_rate", "pre_cancel_rate", "apply_rate", "auto_reject_rate", "risk_pass_rate", "cancel_rate",
            "unreachable_rate", "manual_reject_rate", "preship_reject_rate", "ship_rate", "order_ship_rate",
            "review_conversion", "ship_rate_with_recovered", "recovered_uplift")
RATES_12 = RATES_14[:12]
COUNT_COLUMNS = ("orders", "applied", "pre_blocked", "pre_cancelled", "auto_reject", "auto_pass", "manual_reject",
                 "risk_pass", "preship_reject", "cancelled", "unreachable", "pending", "shipped")


def funnel(fact: DataFrame, keys: Sequence[str], variant: str = "current") -> DataFrame:
    """Stage counts and rates per group under one attribution variant.

    ``current`` adds transferred and recovered rejects to automatic rejects;
    ``inclusive`` keeps exam-rejected transfers and pre-ship recoveries at the
    pre-ship stage and counts shipments over all orders; ``legacy`` is the
    inclusive attribution with own-order shipments.  Groups without an own
    order are absent.
    """
    return funnel_of_counts(stage_counts(fact.filter(~F.col("excluded")), keys), keys, variant)


def funnel_of_counts(counts: DataFrame, keys: Sequence[str], variant: str = "current") -> DataFrame:
    """The funnel from stage counts per group; ``keys`` names all other columns to keep."""
    k = counts.filter(F.col("own_orders") > 0)
    c = F.col
    out = {
        "orders": c("orders"), "applied": c("applied"), "pre_blocked": c("pre_blocked"),
        "pre_cancelled": c("own_pre_cancelled"), "unreachable": c("own_unreachable"), "pending": c("own_pending"),
        "manual_reject": c("own_manual_reject") + c("t_man"),
        "cancelled": c("own_cancelled") + c("own_refunded"),
    }
    if variant == "current":
        out.update({
            "auto_reject": c("own_auto_reject") + c("t_auto") + c("r_auto") + c("t_pre") + c("r_pre"),
            "auto_pass": c("own_auto_pass") + c("t_man"),
            "risk_pass": c("own_risk_pass"),
            "preship_reject": c("own_preship_reject"),
            "shipped": c("own_shipped"),
        })
    elif variant in ("inclusive", "legacy"):
        out.update({
            "auto_reject": c("own_auto_reject") + c("t_auto") + c("r_auto"),
            "auto_pass": c("own_auto_pass") + c("t_man") + c("t_pre") + c("r_pre"),
            "risk_pass": c("own_risk_pass") + c("t_pre") + c("r_pre"),
            "preship_reject": c("own_preship_reject") + c("t_pre") + c("r_pre"),
            "shipped": c("all_shipped") if variant == "inclusive" else c("own_shipped"),
        })
    else:
        raise ValueError(f"unknown funnel variant {variant!r}")
    cols = [c(x) for x in keys] + [out[name].cast("long").alias(name) for name in COUNT_COLUMNS]
    if variant in ("current", "legacy"):
        cols.append(c("r_ship").cast("long").alias("r_ship"))
    result = k.select(*cols)
    return with_rates(result, RATES_14 if variant in ("current", "legacy") else RATES_12)


def intraday_funnel(fact: DataFrame, cutoff_hour: int = 23) -> DataFrame:
    """Daily counts of orders created up to ``cutoff_hour`` inclusive, with transfer adjustments only."""
    sub = fact.filter(~F.col("excluded") & (F.hour("create_time") <= F.lit(cutoff_hour)))
    k = stage_counts(sub, ["order_date"])
    c = F.col
    result = k.select(
        "order_date", c("orders"), c("applied"), c("pre_blocked"),
        (c("own_auto_reject") + c("t_auto")).alias("auto_reject"),
        (c("own_auto_pass") + c("t_man") + c("t_pre")).alias("auto_pass"),
        (c("own_manual_reject") + c("t_man")).alias("manual_reject"),
        (c("own_risk_pass") + c("t_pre")).alias("risk_pass"),
        (c("own_preship_reject") + c("t_pre")).alias("preship_reject"),
        *[c(f"own_{s}").alias(s) for s in ("cancelled", "shipped", "pre_cancelled", "unreachable", "pending")],
    )
    return with_rates(result.select("order_date", *COUNT_COLUMNS), RATES_12)


def product_funnel(fact: DataFrame) -> DataFrame:
    """Funnel per product (model + '_' + storage); orders and applications over all orders, stages over own."""
    prod = fact.filter(~F.col("excluded")).withColumn("product",
                                                      F.concat(F.col("device_model"), F.lit("_"), F.col("storage")))
    own = F.col("is_own")
    k = prod.filter(F.col("product").isNotNull()).groupBy("product").agg(
        F.count(F.lit(1)).alias("orders"),
        _ci(F.col("f_applied")).alias("applied"),
        _ci(own & F.col("f_pre_blocked")).alias("pre_blocked"),
        _ci(own & F.col("f_auto_reject")).alias("auto_reject"),
        _ci(own & F.col("f_manual_reject")).alias("manual_reject"),
        _ci(own & F.col("f_shipped")).alias("shipped"),
    )
    c = F.col
    k = (k.withColumn("auto_pass", c("applied") - c("auto_reject"))
         .withColumn("risk_pass", c("applied") - c("auto_reject") - c("manual_reject")))
    return k.select(*k.columns,
                    ratio(c("pre_blocked"), c("orders")).alias("block_rate"),
                    ratio(c("applied"), c("orders")).alias("apply_rate"),
                    ratio(c("auto_reject"), c("applied")).alias("auto_reject_rate"),
                    ratio(c("risk_pass"), c("applied")).alias("risk_pass_rate"),
                    ratio(c("manual_reject"), c("applied")).alias("manual_reject_rate"),
                    ratio(c("shipped"), c("applied")).alias("ship_rate"),
                    ratio(c("shipped"), c("orders")).alias("order_ship_rate"))


def merchant_counts(fact: DataFrame, keys: Sequence[str] = ("merchant", "order_date"), more: Sequence[Column] = ()) -> DataFrame:
    """Per merchant group over all of its kept orders, with no transfer adjustment; ``more`` adds aggregates of the same pass."""
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        _ci(F.col("f_applied")).alias("applied"),
        _ci(F.col("f_pre_blocked")).alias("pre_blocked"),
        _ci(F.col("f_pre_cancelled")).alias("pre_cancelled"),
        _ci(F.col("f_auto_reject")).alias("auto_reject"),
        _ci(F.col("f_manual_reject")).alias("manual_reject"),
        _ci(F.col("f_cancelled")).alias("cancelled"),
        _ci(F.col("f_shipped")).alias("shipped"),
        *more,
    )


def merchant_funnel(fact: DataFrame) -> DataFrame:
    k = merchant_counts(fact).withColumnRenamed("merchant", "merchant_name")
    c = F.col
    return k.select(
        "merchant_name", "order_date", "orders", "applied", "pre_blocked", "auto_reject", "manual_reject", "shipped",
        c("applied").alias("auto_pass"),
        (c("applied") - c("auto_reject") - c("manual_reject")).alias("risk_pass"),
        ratio(c("applied"), c("orders")).alias("apply_rate"),
        ratio(c("shipped"), c("applied")).alias("ship_rate"),
        ratio(c("shipped"), c("orders")).alias("order_ship_rate"))
