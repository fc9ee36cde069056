"""String expressions: Unicode trimming, marker extraction, substring tests."""

from __future__ import annotations

import re
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space, including full-width spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def ustrip(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def contains_any(col: Column, needles: Iterable[str]) -> Column:
    """True when ``col`` contains any needle; NULL text never matches."""
    needles = list(needles)
    if not needles:
        return F.lit(False)
    test = None
    for needle in needles:
        hit = col.contains(needle)
        test = hit if test is None else (test | hit)
    return F.coalesce(test, F.lit(False))


def equals_any(col: Column, values: Iterable[str]) -> Column:
    return F.coalesce(col.isin(list(values)), F.lit(False))


def text_after_marker(col: Column, marker: str) -> Column:
    """Text after the first ``marker`` up to the next '$', the next ``marker`` or the end, trimmed.

    NULL when the marker is absent; an empty reason stays ''.
    """
    after = F.get(F.split(col, re.escape(marker), 2), 1)
    upto_dollar = F.substring_index(after, "$", 1)
    upto_marker = F.substring_index(upto_dollar, marker, 1)
    return F.when(F.instr(col, marker) > 0, ustrip(upto_marker))


def device_model(product_name: Column) -> Column:
    """'iPhone' + digits + optional ProMax/Pro/Max from a product name with spaces removed."""
    compact = F.regexp_replace(product_name, r"(?U)\s", "")
    return F.regexp_substr(compact, F.lit(r"iPhone\d+(?:ProMax|Pro|Max)?"))
