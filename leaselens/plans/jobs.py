"""Whole jobs that write their results to shared storage and read them back.

Each job takes the snapshot folder and an output folder.  The functions
named after a report (``clean_orders`` and so on) write under a fresh run
folder of the session's shared checkpoint root, so the call is
self-contained; schedulers call the ``*_job`` forms with their own folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.operators import entities as en
from leaselens.operators import graph
from leaselens.operators import repayment as rp
from leaselens.operators.orders import first_lines, latest_orders
from leaselens.operators.rows import first_per_key
from leaselens.plans import queries as q
from leaselens.plans.weekly import margin_by_week
from leaselens.session import work_dir
from leaselens.sinks import reports, tables as table_sink
from leaselens.sources.raw_load import load_raw_extracts
from leaselens.sources.tables import Tables, stream_source
from leaselens.streaming import order_counts, order_state, sessions as stream_sessions

# ------------------------------------------------------------------ cleaned order fact

FACT_COLUMNS = (
    "order_id", "order_number", "create_time", "order_date", "status", "status_label", "user_id", "true_name",
    "id_card_num", "mobile", "source_channel", "channel", "activity_name", "merchant_id", "merchant",
    "order_type", "order_method", "channel_type_id", "all_money", "all_rental", "all_deposit", "purchase_amount",
    "has_actual", "buy_service_product", "product_name", "device_model", "colour", "storage", "term",
    "new_actual_money", "trace_id", "rejected", "result", "tips", "qvt_result", "is_vip", "status_result",
    "qvt_risk", "cancel_reason", "manual_reason", "unreachable_reason", "notes_text", "status_r", "status_re",
    "status_ra", "review_state", "f_applied", "f_pre_blocked", "f_pre_cancelled", "f_auto_reject", "f_auto_pass",
    "f_manual_reject", "f_risk_pass", "f_preship_reject", "f_cancelled", "f_unreachable", "f_pending", "f_shipped",
    "f_refunded", "excluded", "transferred", "recovered", "is_own", "c_pre", "c_auto", "c_man", "c_r_auto",
    "c_r_pre", "c_r_ship",
)


def clean_orders_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the cleaned order fact partitioned by order date and return it as stored."""
    fact = q.model(spark, root).fact.select(*FACT_COLUMNS)
    fact.write.mode("overwrite").partitionBy("order_date").parquet(out)
    return spark.read.parquet(out)


def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """The whole cleaning job into a fresh folder; returns the stored fact."""
    return clean_orders_job(spark, root, work_dir(spark, "clean_orders"))


# ------------------------------------------------------------------ scheduled weekly report

def weekly_report_job(spark: SparkSession, root: str, out: str | None = None, run_date: str | None = None,
                      start_date: str = "2025-03-03", channel: str = "京东渠道") -> DataFrame:
    """Daily channel funnel with traffic and the two weekly margin reports, from ``start_date`` on.

    Reports are written under ``out/<report>/run_date=<run_date>``; returns one
    row per written report with its row count as read back.
    """
    out = out or work_dir(spark, "weekly_report_job")
    run_date = run_date or dt.date.today().isoformat()
    start = F.lit(dt.date.fromisoformat(start_date))
    orders = q.model(spark, root).stored(work_dir(spark, "order-fact"))
    daily = q.traffic_funnel(orders, channel).filter(F.col("order_date") >= start)
    margin = margin_by_week(orders).filter(F.col("week_end") >= F.date_add(start, 6))
    written = []
    for name, frame in (("daily_channel_funnel", daily),
                        ("weekly_margin_jd", margin.filter(F.col("segment") == "jd")),
                        ("weekly_margin_zfb", margin.filter(F.col("segment") == "zfb"))):
        path = reports.export_report(frame, out, name, run_date)
        back = reports.read_export(spark, path, run_date, frame.schema)
        written.append(back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows"))
    result = written[0]
    for part in written[1:]:
        result = result.unionByName(part)
    return result.select("report", F.lit(run_date).alias("run_date"), "rows")


# ------------------------------------------------------------------ business-day export

def _business_day(day: str):
    d = dt.date.fromisoformat(day)
    end = dt.datetime.combine(d, dt.time(18, 0))
    return end - dt.timedelta(days=1), end


def latest_business_day(spark: SparkSession, root: str, channel: str = "抖音渠道") -> str:
    """The business day (ending 18:00) that holds the channel's newest order; a day before 1970 if none."""
    newest = (q.model(spark, root).latest.filter(F.col("channel") == channel)
              .agg(F.max("create_time").alias("t")).first()["t"])
    if newest is None:
        return "1969-12-31"
    day = newest.date()
    if newest.time() > dt.time(18, 0):
        day += dt.timedelta(days=1)
    return day.isoformat()


def daily_channel_rows(spark: SparkSession, root: str, day: str | None = None,
                       channel: str = "抖音渠道") -> DataFrame:
    """One business day of one channel's orders, one row per person and order time.

    ``day`` defaults to the business day holding the channel's newest order.
    """
    m = q.model(spark, root)
    t = m.t
    start, end = _business_day(day or latest_business_day(spark, root, channel))
    orders = m.latest.filter(F.col("create_time").between(F.lit(start), F.lit(end)) & (F.col("channel") == channel))
    people = t.renters.select(F.col("id").alias("user_id"), "true_name", "id_card_num", "mobile")
    orders = first_per_key(orders.join(people, "user_id", "left"), ["id_card_num", "create_time"],
                           [F.col("id").asc()]).withColumnRenamed("id", "order_id")
    lines = first_lines(t.order_lines).select("order_id", "term")
    rents = rp.paid_rent(rp.instalment_dedup(t.instalments)).select("order_id", "paid_total", "first_rent")
    notes = (t.order_notes.groupBy("order_id")
             .agg(F.array_sort(F.collect_list(F.struct("seq", "describes"))).alias("_n"))
             .select("order_id", F.transform("_n", lambda n: n.getField("describes")).alias("_texts")))
    notes = notes.select("order_id", F.when(F.size(F.filter("_texts", lambda x: x.isNotNull())) > 0,
                                            F.array_join("_texts", ";")).alias("notes"))
    zero = F.lit(0).cast("decimal(18,2)")
    return (orders.join(lines, "order_id", "left").join(rents, "order_id", "left").join(notes, "order_id", "left")
            .select("order_id", "order_number", "create_time", "term", F.col("all_rental").alias("total_rent"),
                    F.coalesce("first_rent", zero).cast("decimal(18,2)").alias("first_rent"),
                    F.coalesce("paid_total", zero).cast("decimal(18,2)").alias("paid_rent"),
                    "status", "true_name", "mobile",
                    F.concat("delivery_province_name", "delivery_city_name", "delivery_county_name",
                             "delivery_detail_address").alias("address"),
                    "notes"))


def daily_channel_export_job(spark: SparkSession, root: str, out: str, day: str | None = None,
                             channel: str = "抖音渠道") -> DataFrame:
    """Write the business day's export under its date and return what was written."""
    day = day or latest_business_day(spark, root, channel)
    rows = daily_channel_rows(spark, root, day, channel)
    path = reports.export_report(rows, out, "daily_channel_export", day)
    return reports.read_export(spark, path, day, rows.schema)


def daily_channel_export(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """The business-day export of the Douyin channel, written and read back (default: its newest day)."""
    return daily_channel_export_job(spark, root, work_dir(spark, "daily_channel_export"), day)


# ------------------------------------------------------------------ report refresh and export

def daily_order_counts(spark: SparkSession, root: str):
    """Report function of the running daily order-count report: (first, last) -> rows."""
    orders = Tables(spark, root).rental_orders.filter(F.col("create_time").isNotNull())

    def compute(first: dt.date, last: dt.date) -> DataFrame:
        day = F.to_date("create_time")
        return (orders.filter(day.between(F.lit(first), F.lit(last)))
                .groupBy(day.alias("order_date")).agg(F.count_distinct("id").alias("orders")))
    return compute


def report_upsert_job(spark: SparkSession, root: str, path: str, as_of_dates, trailing_days: int = 7) -> DataFrame:
    """Refresh the running report at ``path`` once per as-of date, in order, and return it."""
    compute = daily_order_counts(spark, root)
    for as_of in as_of_dates:
        reports.upsert_daily(spark, compute, path, as_of, trailing_days)
    return reports.read_daily(spark, path).select("order_date", "orders")


def report_upsert(spark: SparkSession, root: str, trailing_days: int = 7) -> DataFrame:
    """Backfill the report, then refresh its trailing week as of the last order date."""
    orders = Tables(spark, root).rental_orders
    bounds = orders.agg(F.min(F.to_date("create_time")).alias("a"), F.max(F.to_date("create_time")).alias("b")).first()
    first, last = bounds["a"], bounds["b"]
    span = (last - first).days + 1
    backfill_as_of = last - dt.timedelta(days=trailing_days)
    path = work_dir(spark, "report_upsert")
    compute = daily_order_counts(spark, root)
    reports.upsert_daily(spark, compute, path, backfill_as_of, max(span - trailing_days, 1))
    reports.upsert_daily(spark, compute, path, last, trailing_days)
    return reports.read_daily(spark, path).select("order_date", "orders")


def merchant_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders per merchant with the merchant name of its highest order id."""
    orders = Tables(spark, root).rental_orders
    named = first_per_key(orders, ["merchant_id"], [F.col("id").desc()]).select(
        "merchant_id", F.regexp_replace("merchant_name", r"(?U)^\s+|\s+$", "").alias("merchant_name"))
    counts = orders.groupBy("merchant_id").agg(F.count_distinct("id").alias("orders"))
    return named.join(counts, "merchant_id")


def report_export(spark: SparkSession, root: str, run_date: str = "2025-09-01",
                  name: str = "merchant_orders") -> DataFrame:
    """Write the merchant report under its run date and return the rows read back."""
    out = work_dir(spark, "report_export")
    report = merchant_orders(spark, root)
    path = reports.export_report(report, out, name, run_date)
    return reports.read_export(spark, path, run_date, report.schema).select("merchant_id", "merchant_name", "orders")


# ------------------------------------------------------------------ loads

def raw_extract_load(spark: SparkSession, root: str) -> DataFrame:
    """Validate the raw extracts and publish clean tables; returns the per-table counts."""
    return load_raw_extracts(spark, root, work_dir(spark, "raw_extract_load"))


def entity_table_append_job(spark: SparkSession, root: str, table: str) -> DataFrame:
    rows = en.entity_rows(Tables(spark, root).documents)
    table_sink.append_new_keys(spark, rows, table, "id")
    return spark.read.parquet(table)


def entity_table_append(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-append documents with their entities to a keyed entity table."""
    return entity_table_append_job(spark, root, work_dir(spark, "entity_table") + "/entities").select(
        "id", "raw_text", "emails", "phones", "dates", "created_at")


# ------------------------------------------------------------------ streams

def latest_order_state(spark: SparkSession, root: str) -> DataFrame:
    """Stream the order versions into a latest-state table and return it once drained."""
    base = work_dir(spark, "latest_order_state")
    order_state.run_latest_state(spark, stream_source(spark, root, "rental_orders"), f"{base}/state", f"{base}/checkpoint")
    return order_state.read_state(spark, f"{base}/state").select(
        "id", "order_number", "create_time", "update_time", "status", "user_id", "merchant_id", "order_type",
        "all_rental")


def order_count_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the order versions into live daily counts per channel and return them once drained."""
    base = work_dir(spark, "order_count_stream")
    order_counts.run_order_counts(spark, stream_source(spark, root, "rental_orders"), f"{base}/state", f"{base}/counts",
                                  f"{base}/checkpoint")
    return order_counts.read_counts(spark, f"{base}/counts")


def session_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the event log into session fragments and return the sessions once drained."""
    base = work_dir(spark, "session_stream")
    stream_sessions.run_session_fragments(spark, stream_source(spark, root, "events"), f"{base}/fragments",
                                          f"{base}/checkpoint")
    return stream_sessions.sessions_from_fragments(spark, f"{base}/fragments").select(
        "user_id", "session_start", "session_end", "events")


# ------------------------------------------------------------------ identity graph

def identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Renters linked into identity clusters by shared identifiers."""
    t = Tables(spark, root)
    return graph.identity_clusters(t.renters, t.rental_orders)
