"""Validated load of the raw extracts into clean stored tables.

Each extract is read with its declared schema.  Rows whose identifier is NULL
or whose JSON text is not valid JSON are quarantined with a reason; the other
rows are stored unchanged.  Every run overwrites its outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.functions.json import is_valid_json
from leaselens.sources.tables import RENTAL_TABLES, read_table

# Identifier columns and JSON text columns of each extract.
IDENTIFIERS = {
    "rental_orders": ("id",), "renters": ("id",), "order_lines": ("seq", "order_id"),
    "order_risk": ("order_id",), "order_notes": ("seq", "order_id"), "risk_exams": ("seq",),
    "auto_verdicts": ("seq",), "platform_verdicts": ("seq", "order_id"), "instalments": ("seq", "order_id"),
    "order_payments": ("seq", "order_id"), "transfers": ("seq", "order_id"), "channel_traffic": ("scene", "day"),
}
JSON_COLUMNS = {
    "order_risk": ("decision_result", "risk"), "order_lines": ("sku_attributes",), "risk_exams": ("data",),
    "auto_verdicts": ("data",), "platform_verdicts": ("result",),
}


def quarantine_reason(table: str) -> Column:
    reason = None
    for key in IDENTIFIERS.get(table, ()):
        test = F.col(key).isNull()
        label = F.lit(f"null {key}")
        reason = F.when(test, label) if reason is None else reason.when(test, label)
    for col in JSON_COLUMNS.get(table, ()):
        test = F.col(col).isNotNull() & ~is_valid_json(F.col(col))
        label = F.lit(f"invalid json in {col}")
        reason = F.when(test, label) if reason is None else reason.when(test, label)
    return reason if reason is not None else F.lit(None).cast("string")


def load_raw_extracts(spark: SparkSession, source_root: str, target_root: str,
                      tables=RENTAL_TABLES) -> DataFrame:
    """Validate and publish every extract; return per-table read, quarantined and loaded counts."""
    target = target_root.rstrip("/")
    for name in tables:
        tagged = read_table(spark, source_root, name).withColumn("_reason", quarantine_reason(name))
        tagged.filter(F.col("_reason").isNull()).drop("_reason").write.mode("overwrite").parquet(
            f"{target}/tables/{name}")
        (tagged.filter(F.col("_reason").isNotNull())
         .select(F.to_json(F.struct(*[c for c in tagged.columns if c != "_reason"])).alias("row"),
                 F.col("_reason").alias("reason"))
         .write.mode("overwrite").parquet(f"{target}/quarantine/table_name={name}"))
    counts = None
    for name in tables:
        sides = {"rows_read": read_table(spark, source_root, name), "rows_loaded": spark.read.parquet(f"{target}/tables/{name}"),
                 "rows_quarantined": spark.read.parquet(f"{target}/quarantine/table_name={name}")}
        # Each side is counted by itself, so that a row lost on the way shows.
        part = spark.range(1).select(F.lit(name).alias("table_name"), *[
            rows.agg(F.count(F.lit(1))).scalar().alias(side) for side, rows in sides.items()])
        counts = part if counts is None else counts.unionByName(part)
    return counts.select("table_name", "rows_read", "rows_quarantined", "rows_loaded")
