"""Which orders the business counts as its own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselens.config import DEFAULT_POLICY, Policy
from leaselens.functions.text import contains_any, ustrip


def with_ownership(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add trimmed ``merchant`` and the ``excluded``, ``transferred``, ``recovered`` and ``is_own`` marks.

    Excluded orders belong to third-party merchants, transferred ones were
    handed to a partner after a reject, and recovered ones were taken back by a
    second-chance strategy; everything else is own business.
    """
    merchant = ustrip(F.col("merchant_name"))
    excluded = F.coalesce(merchant.isin(list(policy.excluded_merchants)), F.lit(False))
    transferred = F.coalesce(merchant.isin(list(policy.transfer_merchants)), F.lit(False))
    recovered = ~transferred & contains_any(F.col("tips"), policy.recovery_tags)
    return df.withColumns({"merchant": merchant, "excluded": excluded, "transferred": transferred,
                           "recovered": recovered, "is_own": ~excluded & ~transferred & ~recovered})
