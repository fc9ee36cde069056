"""Join helpers for keys with many NULLs.

In a left join every NULL key hashes to the same shuffle partition, yet a NULL
key never matches.  When a third of the rows lack the key (orders without a
risk trace, say), that one partition holds a third of the data.  The helpers
here give each NULL-key row a surrogate join key derived from the row itself,
which spreads those rows over all partitions, while the join condition still
requires the real key to be present, so they never match.  The surrogate is a
hash of the row's values, so a recomputed task sends every row to the same
partition again.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPREAD = "__spread_key"


def left_join_non_null(left: DataFrame, rights: Sequence[DataFrame], key: str) -> DataFrame:
    """Left-join every frame of ``rights`` on the string column ``key``; NULL keys are spread, never matched.

    The joins share one surrogate key, so the left rows are shuffled once for all of them.
    """
    surrogate = F.concat(F.lit("\u0000"), F.xxhash64(*[F.col(c) for c in left.columns]).cast("string"))
    out = left.withColumn(_SPREAD, F.coalesce(F.col(key), surrogate))
    for right in rights:
        r = right.withColumnRenamed(key, "__right_key")
        cond = (out[_SPREAD] == r["__right_key"]) & out[key].isNotNull()
        out = out.join(r, cond, "left").drop("__right_key")
    return out.drop(_SPREAD)
