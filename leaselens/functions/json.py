"""JSON documents as typed columns.

A document is parsed only when it is valid JSON: Spark's ``from_json`` is
lenient (single quotes, partial records), while a malformed risk decision must
yield NULL fields.  Scalars read into string fields keep their JSON text, so a
number 0 becomes ``'0'`` and a JSON null becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECISION_SCHEMA = "struct<traceid:string,rejected:array<string>,result:string,tips:string,queue_verify_type:string>"
RISK_SCHEMA = "struct<is_vip:string,status:string,queue_verify_type:string>"
STATUS_SCHEMA = "struct<status:string>"
KV_LIST_SCHEMA = "array<struct<key:string,value:string>>"


def is_valid_json(col: Column) -> Column:
    """Whether a text is one JSON value and nothing else; members with equal names are allowed.

    Spark's parsers stop after the first value.  So the text is read as the first of two elements of a list, the second
    being a hash of it: anything that follows the value would break the list or move the hash.
    """
    mark = F.xxhash64(col).cast("string")
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    both = F.from_json(F.concat(F.lit("["), col, F.lit(","), mark, F.lit("]")), "array<string>", strict)
    return F.coalesce((F.size(both) == 2) & (F.get(both, F.lit(1)) == mark), F.lit(False))


def parse_valid(col: Column, schema: str) -> Column:
    """``from_json`` of a document, or NULL when the text is NULL or not valid JSON."""
    return F.when(is_valid_json(col), F.from_json(col, schema))


def status_text(col: Column) -> Column:
    """The ``status`` member of a verdict document as text ('1' means reject)."""
    return parse_valid(col, STATUS_SCHEMA).getField("status")


def first_value(kv_list: Column, key: str) -> Column:
    """Value of the first ``{"key", "value"}`` element whose key equals ``key``."""
    return F.get(F.filter(kv_list, lambda e: e.getField("key") == F.lit(key)), 0).getField("value")
