"""Build small extract tables from partial rows, using the declared schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from leaselens.sources.tables import SCHEMAS, Tables

SKU = '[{"key":"颜色","value":"黑色"},{"key":"内存","value":"256G"},{"key":"租赁时长","value":"12期"}]'


def frame(spark, name, rows):
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def tables(spark, **rows_by_table) -> Tables:
    overrides = {name: frame(spark, name, rows_by_table.get(name, [])) for name in SCHEMAS}
    return Tables(spark, "/nonexistent", overrides)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))
