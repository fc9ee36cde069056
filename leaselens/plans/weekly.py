"""Weekly and calendar reports built on the daily funnel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.functions.numbers import growth, ratio
from leaselens.operators import funnel as fn
from leaselens.operators import periods as pr
from leaselens.operators import rules as rl
from leaselens.operators.orders import latest_orders
from leaselens.plans.facts import OrderModel
from leaselens.plans.queries import model, review_exempt_daily
from leaselens.plans.risk import pre_reject_hits
from leaselens.sources.tables import Tables


def _daily_orders_per_channel(spark: SparkSession, root: str) -> DataFrame:
    latest = model(spark, root).latest
    return latest.groupBy("channel", F.to_date("create_time").alias("order_date")).agg(
        F.count_distinct("id").alias("orders"))


def date_spine(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Gap-filled daily order counts per channel up to ``as_of`` (default: the last order date)."""
    daily = _daily_orders_per_channel(spark, root).filter(F.col("channel").isNotNull())
    end = dt.date.fromisoformat(as_of) if as_of else daily.agg(F.max("order_date")).scalar()
    return pr.date_spine(daily, "channel", end).select("channel", "order_date", "orders")


def growth_rate(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day growth of orders per channel."""
    spine = date_spine(spark, root)
    return pr.with_growth(spine, "orders", ["channel"], "order_date")


def week_bucket(spark: SparkSession, root: str, end=7) -> DataFrame:
    """Week-ending date of every order date."""
    dates = Tables(spark, root).rental_orders.select(F.to_date("create_time").alias("order_date")).distinct()
    return dates.filter(F.col("order_date").isNotNull()).select(
        "order_date", pr.week_end(F.col("order_date"), end).alias("week_end"))


def _daily_funnel(spark: SparkSession, root: str) -> DataFrame:
    rows = fn.funnel(model(spark, root).fact, ["order_date", "channel"], "current")
    measures = list(fn.COUNT_COLUMNS) + ["r_ship"]
    return rows.groupBy("order_date").agg(*[F.sum(m).alias(m) for m in measures])


def complete_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Daily funnel totals summed over complete Monday-Sunday weeks."""
    daily = _daily_funnel(spark, root)
    return pr.complete_weeks(daily, ["orders", "applied", "shipped"]).select(
        "week_end", "week_label", *[F.col(c).cast("long").alias(c) for c in ("orders", "applied", "shipped")])


def weekly_overview(spark: SparkSession, root: str) -> DataFrame:
    """Week-over-week change of volumes and rates."""
    w = complete_weeks(spark, root).withColumn("_s", F.lit(0))
    w = (w.withColumn("apply_rate", ratio(F.col("applied"), F.col("orders")))
         .withColumn("ship_rate", ratio(F.col("shipped"), F.col("applied")))
         .withColumn("order_ship_rate", ratio(F.col("shipped"), F.col("orders"))))
    for c in ("orders", "applied", "shipped"):
        w = pr.with_growth(w, c, ["_s"], "week_end", f"{c}_change")
    for c in ("apply_rate", "ship_rate", "order_ship_rate"):
        w = pr.with_change(w, c, ["_s"], "week_end", f"{c}_change")
    return w.select("week_end", "orders", "orders_change", "applied", "applied_change", "shipped", "shipped_change",
                    "apply_rate", "apply_rate_change", "ship_rate", "ship_rate_change", "order_ship_rate",
                    "order_ship_rate_change")


def weekly_channel_share(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's weekly share of orders, applications and shipments, with its own rates."""
    rows = fn.funnel(model(spark, root).fact, ["order_date", "channel"], "current")
    weeks = pr.full_weeks(rows)
    per = (rows.withColumn("week_end", pr.week_end(F.col("order_date")))
           .join(weeks, "week_end", "left_semi")
           .groupBy("channel", "week_end").agg(*[F.sum(c).alias(c) for c in ("orders", "applied", "shipped")]))
    totals = per.groupBy("week_end").agg(*[F.sum(c).alias(f"_t_{c}") for c in ("orders", "applied", "shipped")])
    c = F.col
    return per.join(totals, "week_end").select(
        "channel", "week_end", c("orders").cast("long").alias("orders"),
        ratio(c("orders"), c("_t_orders")).alias("order_share"),
        ratio(c("applied"), c("_t_applied")).alias("applied_share"),
        ratio(c("shipped"), c("_t_shipped")).alias("shipped_share"),
        ratio(c("applied"), c("orders")).alias("apply_rate"),
        ratio(c("shipped"), c("applied")).alias("ship_rate"),
        ratio(c("shipped"), c("orders")).alias("order_ship_rate"))


def weekly_review_exempt(spark: SparkSession, root: str) -> DataFrame:
    """Weekly review-exempt shares, overall and in the Zhima channel."""
    daily = review_exempt_daily(spark, root)
    measures = [c for c in daily.columns if c != "order_date"]
    w = pr.complete_weeks(daily, measures)
    c = F.col
    return w.select("week_end",
                    ratio(c("applied_exempt"), c("applied_all")).alias("applied_share"),
                    ratio(c("shipped_exempt"), c("shipped_all")).alias("shipped_share"),
                    ratio(c("zm_applied_exempt"), c("zm_applied_all")).alias("zm_applied_share"),
                    ratio(c("zm_shipped_exempt"), c("zm_shipped_all")).alias("zm_shipped_share"),
                    ratio(c("shipped_exempt"), c("applied_exempt")).alias("exempt_conversion"))


def weekly_deposit_free(spark: SparkSession, root: str) -> DataFrame:
    """Weekly funnel rates from summed daily counts, with screen-insurance take-up."""
    insured = F.count_if(F.col("is_own") & F.col("f_shipped") & (F.col("buy_service_product") == 1)).alias("insured")
    counts = fn.raw_stage_counts(model(spark, root).fact.filter(~F.col("excluded")), ["order_date", "channel"], [insured])
    rows = fn.funnel_of_counts(fn.with_transfer_rule(counts), ["order_date", "channel", "insured"])
    w = pr.complete_weeks(rows, list(fn.COUNT_COLUMNS) + ["r_ship", "insured"])
    rates = [r for r in fn.RATES_14 if r not in ("pre_cancel_rate", "recovered_uplift")]
    return fn.with_rates(w, rates).select("week_end", *rates, ratio(F.col("insured"), F.col("shipped")).alias("insurance_rate"))


_RATIO_BASE = {"pre_blocked": "orders", "pre_cancelled": "orders", "applied": "orders"}
_RATIO_MEASURES = ("pre_blocked", "pre_cancelled", "applied", "auto_reject", "manual_reject", "preship_reject",
                   "cancelled", "unreachable", "pending", "shipped")


def weekly_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Long form of weekly values and their ratios, the base chosen by measure."""
    w = pr.complete_weeks(_daily_funnel(spark, root), list(fn.COUNT_COLUMNS))
    c = F.col
    rows = [F.struct(F.lit(m).alias("measure"), c(m).cast("long").alias("value"),
                     ratio(c(m), c(_RATIO_BASE.get(m, "applied"))).alias("ratio")) for m in _RATIO_MEASURES]
    rows.append(F.struct(F.lit("shipped_over_orders").alias("measure"), c("shipped").cast("long").alias("value"),
                         ratio(c("shipped"), c("orders")).alias("ratio")))
    rows.append(F.struct(F.lit("review_conversion").alias("measure"), c("shipped").cast("long").alias("value"),
                         ratio(c("shipped"), c("auto_pass")).alias("ratio")))
    return w.select("week_end", F.explode(F.array(*rows)).alias("r")).select("week_end", "r.*")


def weekly_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Weekly funnel per merchant over weeks wholly inside the order period, gaps counted as 0."""
    m = model(spark, root)
    daily = fn.merchant_counts(m.enriched)
    # Weeks wholly inside the period of the orders: the first one starts on its first day or later, the last one ends on its last day or before.
    first_end = m.kept.agg(pr.week_end(F.date_add(F.min("order_date"), 6))).scalar()
    last_end = m.kept.agg(F.date_sub(pr.week_end(F.date_add(F.max("order_date"), 1)), 7)).scalar()
    measures = ("orders", "applied", "pre_blocked", "pre_cancelled", "auto_reject", "manual_reject", "cancelled",
                "shipped")
    weekly = (daily.withColumn("week_end", pr.week_end(F.col("order_date")))
              .groupBy("merchant", "week_end").agg(*[F.sum(x).alias(x) for x in measures]))
    ends = F.when(first_end <= last_end, F.sequence(first_end, last_end, F.expr("INTERVAL 7 DAYS")))
    grid = daily.select("merchant").distinct().select("merchant", F.explode(ends).alias("week_end"))
    # NULL-safe on the merchant, so orders without a merchant name keep their counts.
    on = grid["merchant"].eqNullSafe(weekly["merchant"]) & (grid["week_end"] == weekly["week_end"])
    g = (grid.join(weekly, on, "left").select(grid["merchant"], grid["week_end"], *[weekly[x] for x in measures])
         .fillna(0, subset=list(measures)))
    c = F.col
    return g.select(
        c("merchant").alias("merchant_name"), "week_end",
        *[c(x).cast("long").alias(x) for x in ("orders", "applied", "shipped")],
        (c("applied") - c("auto_reject")).cast("long").alias("auto_pass"),
        (c("applied") - c("auto_reject") - c("manual_reject")).cast("long").alias("risk_pass"),
        ratio(c("applied"), c("orders")).alias("apply_rate"),
        ratio(c("shipped"), c("applied")).alias("ship_rate"),
        ratio(c("shipped"), c("orders")).alias("order_ship_rate"))


def weekly_margin(spark: SparkSession, root: str) -> DataFrame:
    """Weekly buyout margin and rent-to-deposit ratio of shipped own orders, per segment."""
    return margin_by_week(model(spark, root))


def margin_by_week(m: OrderModel) -> DataFrame:
    f = m.enriched.filter(F.col("is_own") & F.col("f_shipped") & (F.col("purchase_amount") > 0))
    segs = F.array_compact(F.array(F.when(F.col("channel") == m.policy.jd_channel, F.lit("jd")),
                                   F.when(F.col("order_type") == "ZFB_ORDER", F.lit("zfb"))))
    daily = (f.withColumn("segment", F.explode(segs))
             .groupBy("segment", "order_date").agg(
                 F.count(F.lit(1)).alias("orders"), F.sum("new_actual_money").alias("buyout"),
                 F.sum("purchase_amount").alias("cost"),
                 F.avg(F.col("all_rental").cast("double")).alias("mean_rent"),
                 F.avg(F.col("all_deposit").cast("double")).alias("mean_deposit")))
    w = pr.complete_weeks(daily, ["orders", "buyout", "cost", "mean_rent", "mean_deposit"], series=["segment"])
    c = F.col
    return w.select(
        "segment", "week_end", c("orders").cast("long").alias("orders"),
        c("buyout").cast("decimal(38,2)").alias("buyout"), c("cost").cast("decimal(38,2)").alias("cost"),
        ratio(c("buyout") - c("cost"), c("cost")).alias("margin"),
        c("mean_rent").alias("sum_daily_mean_rent"), c("mean_deposit").alias("sum_daily_mean_deposit"),
        ratio(c("mean_rent"), c("mean_deposit")).alias("rent_ratio"))


def rule_hits_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly pre-application rule hits with week-over-week growth."""
    m = model(spark, root)
    cancelled_days = m.enriched.filter(F.col("status") == 13).select("order_date")
    weeks = pr.full_weeks(cancelled_days).select(F.date_sub("week_end", 6).alias("week_start"))
    hits = (pre_reject_hits(spark, root).withColumn("week_start", pr.week_start(F.col("order_date")))
            .groupBy("rule", "week_start").agg(F.sum("hits").alias("hits")))
    grid = weeks.select("week_start", F.explode(F.array(*[F.lit(r.rule_id) for r in rl.PRE_REJECT_RULES]))
                        .alias("rule"))
    g = grid.join(hits, ["rule", "week_start"], "left").fillna(0, subset=["hits"])
    g = pr.with_growth(g, "hits", ["rule"], "week_start")
    return g.select("rule", "week_start", F.col("hits").cast("long").alias("hits"), "growth")
