"""The cleaned order fact, in layers: one row per order with what reports group by.

A report starts from the lowest layer that has its columns, and so reads no more tables than it needs: ``wide`` (every real
order with its side tables), ``kept`` (one order per person and day), ``decided`` (with risk decision and ownership),
``enriched`` (with verdicts and review state) and ``fact`` (with transfer and recovery marks).

``OrderModel`` wires the preparation operators together lazily; nothing runs
until a report asks for rows.  The fact is one linear pipeline: each side
table (risk decision, notes, first line, verdicts) is reduced to one row per
order or trace once and joined once, so every join is one-to-one and no
intermediate is derived twice.  The as-of exam match of transferred orders
runs on its own narrow plan (orders at transfer merchants, their renter and
decision time) and joins the fact by order id.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaselens.config import DEFAULT_POLICY, Policy
from leaselens.functions.codes import status_label
from leaselens.functions.json import status_text
from leaselens.functions.text import contains_any, ustrip
from leaselens.operators import orders as ops
from leaselens.operators import review
from leaselens.operators.asof import asof_latest_before
from leaselens.operators.joins import left_join_non_null
from leaselens.operators.ownership import with_ownership
from leaselens.operators.rows import latest_per_key
from leaselens.sources.tables import Tables


class OrderModel:
    """Lazy plans over one snapshot of the raw extracts."""

    def __init__(self, tables: Tables, policy: Policy = DEFAULT_POLICY):
        self.t = tables
        self.policy = policy

    # ------------------------------------------------------------ per-order side tables
    @cached_property
    def latest(self) -> DataFrame:
        """Latest version of every order id, with its attributed channel."""
        # The channel comes first, so that its five inputs need not be shuffled.
        return ops.latest_orders(ops.with_channel(self.t.rental_orders, self.policy))

    @cached_property
    def risk(self) -> DataFrame:
        return ops.risk_fields(self.t.order_risk)

    @cached_property
    def notes(self) -> DataFrame:
        return ops.note_summary(self.t.order_notes, self.policy)

    @cached_property
    def lines(self) -> DataFrame:
        return ops.first_lines(self.t.order_lines)

    @cached_property
    def transfer_reasons(self) -> DataFrame:
        """The latest transfer reason of each order."""
        return latest_per_key(self.t.transfers, ["order_id"], "seq").select("order_id", F.col("reason").alias("transfer_reason"))

    @cached_property
    def risk_verdicts(self) -> DataFrame:
        """Risk fields per order with the automatic and pre-shipping verdicts of its trace.

        The trace-keyed verdicts meet the narrow risk table, so the wide order
        rows are only ever joined on the order id.
        """
        risk = self.risk.drop("rejected_list")
        verdicts = [review.latest_auto_verdicts(self.t.auto_verdicts), review.latest_exam_by_trace(self.t.risk_exams)]
        return left_join_non_null(risk, verdicts, "trace_id")

    # ------------------------------------------------------------ every real order
    @cached_property
    def wide(self) -> DataFrame:
        """Latest version of every real order with its renter, first line, notes, risk decision and transfer.

        Columns of the order itself are unchanged; nothing is dropped as a repeat.  Every side table has one row per order.
        """
        orders = ops.real_orders(ops.latest_orders(self.t.rental_orders), self.t.renters, self.policy).withColumnRenamed("id", "order_id")
        lines = self.lines.select("order_id", "product_name", "sku_attributes", "new_actual_money", "device_model")
        notes = self.notes.select("order_id", F.col("notes_list").alias("notes"))
        risk = self.risk.drop("rejected_list").withColumnRenamed("decision_time", "risk_time")
        for side in (lines, notes, risk, self.transfer_reasons):
            orders = orders.join(side, "order_id", "left")
        return orders.withColumns({"order_date": F.to_date("create_time"), "status_label": status_label(F.col("status"))})

    # ------------------------------------------------------------ scope and dedup
    @cached_property
    def scoped(self) -> DataFrame:
        return ops.scope_orders(self.latest, self.t.renters, self.lines, self.notes.drop("notes_list"), self.policy)

    @cached_property
    def kept(self) -> DataFrame:
        """Orders kept by deduplication: one per person and day."""
        return ops.dedup_person_day(self.scoped)

    @cached_property
    def decided(self) -> DataFrame:
        """Kept orders with their risk decision and ownership, but without verdicts."""
        orders = self.kept.withColumnRenamed("id", "order_id").drop("fake_order")
        return with_ownership(orders.join(self.risk.drop("rejected_list"), "order_id", "left"), self.policy)

    # ------------------------------------------------------------ the fact
    def reviewed(self, orders: DataFrame) -> DataFrame:
        """``orders`` with risk fields, verdicts and the review state.

        They need ``order_id``, ``order_date``, ``status`` and the reasons from their notes.
        """
        df = orders.join(self.risk_verdicts, "order_id", "left")
        platform = review.latest_platform_verdicts(self.t.platform_verdicts).select(
            "order_id", "verdict_date", F.col("status").alias("_status_p"))
        df = (df.join(platform, "order_id", "left")
              .withColumn("status_ra", F.when(F.col("verdict_date") == F.col("order_date"), F.col("_status_p")))
              .drop("_status_p", "verdict_date"))
        return df.withColumn("review_state", review.review_state(
            F.col("status"), F.col("rejected"), F.col("result"), F.col("status_r"), F.col("status_re"),
            F.col("status_ra"), F.col("manual_reason"), F.col("cancel_reason"), F.col("unreachable_reason"), self.policy))

    @cached_property
    def enriched(self) -> DataFrame:
        """Kept orders with risk fields, notes, first line, verdicts, review state and ownership."""
        df = self.reviewed(self.kept.withColumnRenamed("id", "order_id").drop("fake_order"))
        df = df.withColumn("status_label", status_label(F.col("status")))
        return with_ownership(review.with_stage_flags(df, self.policy), self.policy)

    @cached_property
    def transfer_exams(self) -> DataFrame:
        """Orders at transfer merchants with their as-of exam: exam_seq, exam_time, exam_rejected."""
        t = self.t
        merchant = ustrip(F.col("merchant_name"))
        transferred = (self.latest.filter(merchant.isin(list(self.policy.transfer_merchants)))
                       .select(F.col("id").alias("order_id"), "user_id", merchant.alias("merchant_name")))
        people = t.renters.select(F.col("id").alias("user_id"), "id_card_num")
        decided = t.order_risk.groupBy("order_id").agg(F.max("update_time").alias("decision_time"))
        probes = transferred.join(people, "user_id", "left").join(decided, "order_id", "left")
        return self.exam_match(probes)

    def exam_match(self, orders: DataFrame) -> DataFrame:
        """As-of match of each order's person to their latest exam before the decision time."""
        exams = self.t.risk_exams.select("id_card", "time", "seq", "data")
        matched = asof_latest_before(orders, exams, "id_card_num", "decision_time", "id_card", "time", "seq",
                                     ["data"], "order_id")
        return matched.select(
            "*", F.col("match").getField("seq").alias("exam_seq"), F.col("match").getField("time").alias("exam_time"),
            F.coalesce(status_text(F.col("match").getField("data")) == "1", F.lit(False)).alias("exam_rejected"),
        ).drop("match")

    def with_transfer_marks(self, orders: DataFrame) -> DataFrame:
        """``orders`` with the transfer exam and the latest transfer reason, marked as pre-ship, automatic or manual reject."""
        p = self.policy
        exam = self.transfer_exams.select("order_id", "exam_rejected")
        df = orders.join(exam, "order_id", "left").join(self.transfer_reasons, "order_id", "left")
        in_transfer = F.col("transferred") & ~F.col("excluded")
        rejected_exam = F.coalesce(F.col("exam_rejected"), F.lit(False))
        auto = F.coalesce(ustrip(F.col("transfer_reason")) == p.auto_transfer_reason, F.lit(False))
        return df.withColumns({
            "c_pre": in_transfer & rejected_exam,
            "c_auto": in_transfer & ~rejected_exam & auto,
            "c_man": in_transfer & ~rejected_exam & ~auto,
        })

    @cached_property
    def marked(self) -> DataFrame:
        """Enriched orders with transfer marks and the recovery inputs."""
        p = self.policy
        blank = F.coalesce(F.regexp_replace(F.col("rejected"), r"(?U)\s", "") == "", F.lit(False))
        return self.with_transfer_marks(self.enriched).withColumns({
            "_joint": contains_any(F.col("tips"), p.joint_tags),
            "_pre_ship": (F.coalesce(F.col("qvt_risk") == "0", F.col("qvt_risk").isNull())
                          & F.coalesce(F.col("qvt_result") == "1", F.lit(False))),
            "_rec_current": (F.col("recovered") & ~F.col("excluded")
                             & ~(contains_any(F.col("tips"), [p.joint_blank_reason_tag]) & blank)),
            "_rec_base": (~F.col("transferred") & ~F.col("excluded")
                          & contains_any(F.col("tips"), p.base_recovery_tags)),
        })

    def _with_recovery(self, current: bool) -> DataFrame:
        c = F.col
        if current:
            marks = {"c_r_auto": c("_rec_current"),
                     "c_r_pre": c("_rec_current") & ~c("_joint") & c("_pre_ship"),
                     "c_r_ship": c("_rec_current") & ~c("_joint") & c("f_shipped")}
        else:
            marks = {"c_r_auto": c("_rec_base") & F.coalesce(c("qvt_risk") == "1", F.lit(False)),
                     "c_r_pre": c("_rec_base") & c("_pre_ship"),
                     "c_r_ship": c("_rec_base") & ~c("_joint") & c("f_shipped")}
        return self.marked.withColumns(marks).drop("_joint", "_pre_ship", "_rec_current", "_rec_base")

    @cached_property
    def fact(self) -> DataFrame:
        """Kept orders with transfer and recovery marks: the input of the current funnel."""
        return self._with_recovery(current=True)

    def stored(self, folder: str) -> OrderModel:
        """This model with its fact worked out once and kept in the new folder ``folder``, for jobs with several reports."""
        self.fact.write.parquet(folder)
        kept = OrderModel(self.t, self.policy)
        kept.fact = kept.enriched = self.t.spark.read.parquet(folder)
        return kept

    @cached_property
    def inclusive_fact(self) -> DataFrame:
        """Kept orders marked for the inclusive and legacy funnels (base recovery tags)."""
        return self._with_recovery(current=False)

    @cached_property
    def transfer_classes(self) -> DataFrame:
        """Kept transferred orders with their pre-ship, automatic and manual marks."""
        return self.with_transfer_marks(self.decided.filter(F.col("transferred") & ~F.col("excluded")))

    @cached_property
    def recovered_classes(self) -> DataFrame:
        """Kept recovered orders under the current tags, with their recovery marks."""
        return self.fact.filter(F.col("c_r_auto"))
