"""Code-to-label decoding as JVM-side map lookups."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from leaselens.config import STATUS_LABELS

BUYOUT_LABEL = "已买断"


def _lookup(mapping: dict) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))


def status_label(status: Column) -> Column:
    """Display label of an order status; unknown or NULL codes give NULL."""
    return F.try_element_at(_lookup(STATUS_LABELS), status)


def buyout_label(has_actual: Column) -> Column:
    return F.when(has_actual == 1, F.lit(BUYOUT_LABEL))


def buyout_date(has_actual: Column, update_time: Column) -> Column:
    return F.when(has_actual == 1, F.to_date(update_time))
