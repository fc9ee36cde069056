"""leaselens: Spark-native analytics for a device-rental business.

The library turns raw order, renter, risk, note, verdict, transfer and repayment
extracts into cleaned order facts, conversion funnels, weekly reports, risk-rule
hit counts, drift measures and instalment ledgers, and offers batch text search,
entity extraction and sessionization.  Every operator is a plain function from
DataFrame to DataFrame (or Column to Column) built on the public PySpark API.
"""

from leaselens.config import Policy, DEFAULT_POLICY, LEGACY_POLICY

__all__ = ["Policy", "DEFAULT_POLICY", "LEGACY_POLICY"]
