"""Reports on how customers convert, return and repay, and on how long their orders wait."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaselens.config import FULFILLED_STATUSES
from leaselens.functions.numbers import ratio
from leaselens.operators import funnel as fn
from leaselens.operators import periods as pr
from leaselens.operators import repayment as rp
from leaselens.operators.graph import identity_clusters
from leaselens.plans.facts import OrderModel
from leaselens.plans.queries import model
from leaselens.session import work_dir

NEW_GOODS = "全新"


def device_conversion_report(spark: SparkSession, root: str) -> DataFrame:
    """Conversion by device within the Zhima channel, among its new goods, and at each merchant."""
    return device_conversion(model(spark, root))


def device_conversion(m: OrderModel) -> DataFrame:
    """One pass over the orders: each counts once in every section that it belongs to.

    In the Zhima sections, stages after the application count own orders only, and devices without any are left out.
    """
    c = F.col
    zhima = ~c("excluded") & (c("channel") == m.policy.zhima_channel)
    device = F.concat("device_model", F.lit("_"), "storage")
    nobody = F.lit(None).cast("string")

    def section(belongs, name, merchant, product, counted):
        return F.when(F.coalesce(belongs, F.lit(False)) & product.isNotNull(), F.struct(
            F.lit(name).alias("section"), merchant.alias("merchant_name"), product.alias("product"), counted.alias("counted")))

    sections = F.array_compact(F.array(
        section(zhima, "zhima", nobody, device, c("is_own")), section(zhima & c("product_name").contains(NEW_GOODS), "zhima_new", nobody, device, c("is_own")),
        section(F.lit(True), "merchant", c("merchant"), c("device_model"), F.lit(True))))
    stages = ("pre_blocked", "auto_reject", "manual_reject", "cancelled", "unreachable", "preship_reject", "pending", "shipped")
    rows = m.enriched.select("f_applied", *[f"f_{s}" for s in stages], F.explode(sections).alias("s")).select("*", "s.*")
    counts = rows.groupBy("section", "merchant_name", "product").agg(
        F.count("*").alias("orders"), F.count_if("f_applied").alias("applied"), F.count_if("counted").alias("_counted"),
        *[F.count_if(c("counted") & c(f"f_{s}")).alias(s) for s in stages])
    counts = counts.where("_counted > 0").withColumns({
        "auto_pass": F.when(c("section") == "merchant", c("applied")).otherwise(c("applied") - c("auto_reject")),
        "risk_pass": c("applied") - c("auto_reject") - c("manual_reject"), "pre_cancelled": F.lit(0)})
    rates = ("block_rate", "apply_rate", "auto_reject_rate", "risk_pass_rate", "cancel_rate", "manual_reject_rate", "ship_rate", "order_ship_rate")
    return fn.with_rates(counts, rates).select(
        "section", "merchant_name", "product", "orders", "applied", "pre_blocked", "auto_reject", "auto_pass", "manual_reject", "risk_pass",
        "cancelled", "unreachable", "preship_reject", "pending", "shipped", *rates)


def strategy_repayment(spark: SparkSession, root: str, as_of: str = rp.DEFAULT_AS_OF) -> DataFrame:
    """Repayment of the customers taken back by each second-chance strategy, beside that of ordinary ones (``none``)."""
    return repayment_by_strategy(model(spark, root), as_of)


def repayment_by_strategy(m: OrderModel, as_of: str) -> DataFrame:
    """Instalments are summed up by order before they meet the orders.  An order with several strategies counts under each."""
    c = F.col
    late = rp.overdue_days(rp.instalment_dedup(m.t.instalments), as_of)
    overdue, due = F.coalesce("is_overdue", F.lit(False)), F.coalesce(F.to_date("refund_date") < F.lit(dt.date.fromisoformat(as_of[:10])), F.lit(False))
    amount = lambda name: F.coalesce(F.sum(F.when(due, c(name))), F.lit(0)).cast("decimal(28,2)")
    contracts = late.groupBy("order_id").agg(
        F.bool_or(overdue).alias("overdue"), F.bool_or((c("sort") == 2) & due).alias("second"), F.bool_or((c("sort") == 2) & due & overdue).alias("second_late"),
        amount("money").alias("due"), amount("real_pay_money").alias("paid"))
    tags = F.filter(F.array(*[F.lit(t) for t in m.policy.recovery_tags]), lambda tag: F.coalesce(F.contains(c("tips"), tag), F.lit(False)))
    orders = m.decided.filter(~c("excluded") & ~c("transferred")).select("order_id", F.when(F.size(tags) > 0, tags).otherwise(F.array(F.lit("none"))).alias("tags"))
    g = orders.join(contracts, "order_id").withColumn("strategy", F.explode("tags")).groupBy("strategy").agg(
        F.count("*").alias("contracts"), F.count_if("overdue").alias("overdue_contracts"), F.count_if("second").alias("second_due"),
        F.count_if("second_late").alias("second_overdue"), *[F.sum(x).cast("decimal(28,2)").alias(f"{x}_amount") for x in ("due", "paid")])
    return g.select(
        "strategy", "contracts", "overdue_contracts", ratio(c("overdue_contracts"), c("contracts")).alias("overdue_rate"), "second_due", "second_overdue",
        ratio(c("second_overdue"), c("second_due")).alias("second_overdue_rate"), "due_amount", "paid_amount", ratio(c("paid_amount"), c("due_amount")).alias("collection_rate"))


def renter_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many people of each month's new customers order and rent again in the months after."""
    m = model(spark, root)
    people = identity_clusters(m.t.renters, m.t.rental_orders).select(F.col("id").alias("user_id"), F.col("cluster_id").alias("person"))
    return retention(m.kept.join(people, "user_id"))


def retention(orders: DataFrame) -> DataFrame:
    """``orders`` needs ``person``, ``create_time``, ``status`` and ``all_rental``.  Months in which nobody came back count 0."""
    c = F.col
    rented = F.coalesce(c("status").isin(list(FULFILLED_STATUSES)), F.lit(False))
    active = orders.groupBy("person", F.trunc("create_time", "month").alias("month")).agg(
        F.bool_or(rented).alias("rented"), F.coalesce(F.sum(F.when(rented, c("all_rental"))), F.lit(0)).cast("decimal(28,2)").alias("rent"))
    active = active.withColumn("cohort", F.min("month").over(Window.partitionBy("person")))
    months = active.groupBy("cohort", "month").agg(F.count("*").alias("ordered"), F.count_if("rented").alias("rented"), F.sum("rent").alias("rent"))
    # From here on there is one row per pair of months.
    since = lambda month: F.months_between(month, "cohort").cast("int")
    months = months.withColumn("months_since", since("month"))
    newest = months.agg(F.max("month")).scalar()
    cohorts = months.where("months_since = 0").select("cohort", c("ordered").alias("people"))
    grid = cohorts.select("*", F.explode(F.sequence(F.lit(0), since(newest))).alias("months_since"))
    joined = grid.join(months.drop("month"), ["cohort", "months_since"], "left").fillna(0, ["ordered", "rented"])
    return joined.select("cohort", "months_since", "people", "ordered", "rented", F.coalesce("rent", F.lit(0)).cast("decimal(28,2)").alias("rent"),
                         ratio(c("ordered"), c("people")).alias("return_rate"))


#: Events of an order, in the order in which they count where their times are equal.
EVENTS = ("placed", "auto_verdict", "payment", "transfer", "note", "decision", "platform_verdict", "shipped")


def order_journey(spark: SparkSession, root: str, time_line: str | None = None) -> DataFrame:
    """How long orders wait between one event and the next, by week of the order.

    The time line (a row per event) is written to the new folder ``time_line``, by default one in the session's shared work folder.
    """
    time_line = time_line or work_dir(spark, "order-time-line")
    order_events(model(spark, root)).write.parquet(time_line)
    return waits(spark.read.parquet(time_line))


def order_events(m: OrderModel) -> DataFrame:
    """``order_id``, the order's ``week_start``, ``event`` and ``time`` of everything that happened to each kept order."""
    t = m.t
    orders = m.kept.select(F.col("id").alias("order_id"), pr.week_start(F.to_date("create_time")).alias("week_start"), "create_time", "go_express_date")
    traces = m.risk.where("trace_id is not null").select("order_id", "trace_id")
    sides = {"auto_verdict": t.auto_verdicts.join(traces, "trace_id").select("order_id", "time"), "payment": t.order_payments.select("order_id", "pay_time"),
             "transfer": t.transfers.select("order_id", "transfer_time"), "note": t.order_notes.select("order_id", "create_time"),
             "decision": t.order_risk.select("order_id", "update_time"), "platform_verdict": t.platform_verdicts.select("order_id", "time")}
    happened = None
    for name, rows in sides.items():
        named = rows.toDF("order_id", "time").withColumn("event", F.lit(name))
        happened = named if happened is None else happened.union(named)
    own = orders.select("order_id", "week_start", F.explode(F.array(
        F.struct(F.lit("placed").alias("event"), F.col("create_time").alias("time")), F.struct(F.lit("shipped").alias("event"), F.col("go_express_date").alias("time")))).alias("e"))
    joined = happened.join(orders.select("order_id", "week_start"), "order_id").select("order_id", "week_start", "event", "time")
    return own.select("order_id", "week_start", "e.*").union(joined).where("time is not null")


def waits(time_line: DataFrame) -> DataFrame:
    """Number and length of the transitions between neighbouring events of an order."""
    place = F.array_position(F.array(*[F.lit(e) for e in EVENTS]), F.col("event"))
    following = Window.partitionBy("order_id").orderBy("time", place)
    moves = time_line.select("order_id", "week_start", F.col("event").alias("from_event"), F.lead("event").over(following).alias("to_event"),
                             F.timestamp_diff("SECOND", F.col("time"), F.lead("time").over(following)).alias("wait")).where("to_event is not null")
    keys = ["week_start", "from_event", "to_event"]
    # Equal waits are counted first, so a frequent transition is not gathered row by row.
    counted = moves.groupBy(*keys, "wait").agg(F.count("*").alias("n"))
    group = Window.partitionBy(*keys)
    shares = counted.withColumns({"upto": F.sum("n").over(group.orderBy("wait")), "all": F.sum("n").over(group)})
    within = lambda percent: F.min(F.when(F.col("upto") * 100 >= F.col("all") * percent, F.col("wait")))
    found = shares.groupBy(*keys).agg(F.sum("n").alias("transitions"), within(50).alias("median_seconds"), within(90).alias("p90_seconds"))
    orders = moves.groupBy(*keys).agg(F.count_distinct("order_id").alias("orders"))
    return found.join(orders, keys).select(*keys, "transitions", "orders", "median_seconds", "p90_seconds")
