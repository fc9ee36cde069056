"""Declared schemas of the raw extracts and a loader that applies them.

Reading with a declared schema instead of inference keeps types stable across
snapshots (timestamps stay zone-free, money stays ``decimal(18,2)``) and lets a
changed upstream type fail loudly at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MONEY = T.DecimalType(18, 2)
_TS = T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "rental_orders": _schema(
        ("id", T.LongType()), ("order_number", T.StringType()), ("create_time", _TS), ("update_time", _TS),
        ("status", T.IntegerType()), ("user_id", T.LongType()), ("user_mobile", T.StringType()),
        ("channel", T.StringType()), ("channel_type_id", T.IntegerType()), ("activity_id", T.LongType()),
        ("activity_name", T.StringType()), ("activity_type", T.IntegerType()), ("merchant_id", T.LongType()),
        ("merchant_name", T.StringType()), ("order_method", T.IntegerType()), ("order_type", T.StringType()),
        ("all_money", _MONEY), ("all_rental", _MONEY), ("all_deposit", _MONEY), ("purchase_amount", _MONEY),
        ("has_actual", T.IntegerType()), ("buy_service_product", T.IntegerType()), ("go_express_date", _TS),
        ("go_express_number", T.StringType()), ("delivery_province_name", T.StringType()),
        ("delivery_city_name", T.StringType()), ("delivery_county_name", T.StringType()),
        ("delivery_detail_address", T.StringType())),
    "renters": _schema(
        ("id", T.LongType()), ("true_name", T.StringType()), ("id_card_num", T.StringType()),
        ("mobile", T.StringType()), ("register_time", _TS)),
    "order_lines": _schema(
        ("seq", T.LongType()), ("order_id", T.LongType()), ("product_id", T.LongType()), ("sku_id", T.LongType()),
        ("product_name", T.StringType()), ("sku_attributes", T.StringType()), ("new_actual_money", _MONEY)),
    "order_risk": _schema(
        ("order_id", T.LongType()), ("decision_result", T.StringType()), ("risk", T.StringType()),
        ("update_time", _TS)),
    "order_notes": _schema(
        ("seq", T.LongType()), ("order_id", T.LongType()), ("describes", T.StringType()), ("create_time", _TS)),
    "risk_exams": _schema(
        ("seq", T.LongType()), ("risk_trace_id", T.StringType()), ("id_card", T.StringType()), ("time", _TS),
        ("data", T.StringType())),
    "auto_verdicts": _schema(
        ("seq", T.LongType()), ("trace_id", T.StringType()), ("id_card", T.StringType()), ("time", _TS),
        ("data", T.StringType())),
    "platform_verdicts": _schema(
        ("seq", T.LongType()), ("order_id", T.LongType()), ("time", _TS), ("result", T.StringType())),
    "instalments": _schema(
        ("seq", T.LongType()), ("order_id", T.LongType()), ("sort", T.IntegerType()), ("status", T.IntegerType()),
        ("refund_date", _TS), ("reality_refund_date", _TS), ("money", _MONEY), ("real_pay_money", _MONEY)),
    "order_payments": _schema(
        ("seq", T.LongType()), ("order_id", T.LongType()), ("pay_type", T.StringType()), ("status", T.IntegerType()),
        ("total_freeze_fund_amount", _MONEY), ("trade_no", T.StringType()), ("pay_time", _TS)),
    "transfers": _schema(
        ("seq", T.LongType()), ("order_id", T.LongType()), ("reason", T.StringType()), ("transfer_time", _TS)),
    "channel_traffic": _schema(
        ("scene", T.StringType()), ("day", _TS), ("uv_count", T.LongType()), ("new_uv_count", T.LongType())),
    "documents": _schema(
        ("doc_id", T.LongType()), ("text", T.StringType()), ("lang", T.StringType()), ("source", T.StringType()),
        ("n_chars", T.LongType())),
    "embeddings": _schema(
        ("vec_id", T.LongType()), ("embedding", T.ArrayType(T.FloatType())), ("label", T.IntegerType())),
    "benchmark": _schema(("item_id", T.LongType()), ("text", T.StringType())),
    "events": _schema(
        ("event_id", T.LongType()), ("ts", _TS), ("user_id", T.LongType()), ("event_type", T.StringType()),
        ("value", T.DoubleType()), ("props", T.StringType())),
    "conversations": _schema(
        ("conv_id", T.LongType()), ("turn", T.LongType()), ("role", T.StringType()), ("text", T.StringType())),
}

# Tables of the rental business, in load order.
RENTAL_TABLES = (
    "rental_orders", "renters", "order_lines", "order_risk", "order_notes", "risk_exams", "auto_verdicts",
    "platform_verdicts", "instalments", "order_payments", "transfers", "channel_traffic",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one extract under ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy access to the extracts of one snapshot folder, by attribute or key."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]


def stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Folder and file filter from which to stream one extract.

    A file stream lists a folder: an extract stored as a folder of part files
    is streamed as it is, one stored as a single file through its parent
    folder filtered to that file name.
    """
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path, None
    return root.rstrip("/"), f"{name}.parquet"
