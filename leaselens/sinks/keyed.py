"""A stored table with one row per key that batches are merged into.

Rows lie in buckets by a hash of their key.  Merging a batch reads and rewrites only the buckets that it touches, each in a
new folder.  The last step publishes a list of the folders that now make up the table: a single file, which appears whole or not
at all.  So readers always see a complete version, and a merge that was stopped has changed nothing.
"""

from __future__ import annotations

import uuid
from typing import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class KeyedTable:
    """The table at ``path``, keyed by ``keys``, as the versions that have been published there."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = 16):
        self.spark, self.path, self.keys, self.buckets = spark, path, list(keys), buckets
        self._written: set[str] = set()

    def folders(self, version: int | None = None) -> dict[int, str]:
        """Folder of each bucket that has rows, in the newest version, or the newest one up to ``version``."""
        try:
            listed = self.spark.read.parquet(f"{self.path}/versions")
        except AnalysisException:
            return {}
        if version is not None:
            listed = listed.where(F.col("version") <= version)
        newest: dict[int, dict[int, str]] = {}
        # One row per bucket and version that is still listed.
        for row in listed.where(F.col("version") == listed.agg(F.max("version")).scalar()).collect():
            newest.setdefault(row["version"], {})[row["bucket"]] = row["folder"]
        return newest.get(max(newest, default=-1), {})

    def is_published(self, version: int) -> bool:
        try:
            return not self.spark.read.parquet(f"{self.path}/versions/version={version}").isEmpty()
        except AnalysisException:
            return False

    def read_folders(self, folders: Iterable[str]) -> DataFrame | None:
        """Rows of some buckets; None if there are none."""
        paths = [f"{self.path}/rows/{folder}" for folder in folders]
        return self.spark.read.parquet(*paths) if paths else None

    def read(self) -> DataFrame | None:
        """All rows of the newest version; None before the first one."""
        return self.read_folders(self.folders().values())

    def merge(self, rows: DataFrame, version: int, resolve: Callable[[DataFrame], DataFrame]) -> None:
        """Publish ``version``: the one before it with ``rows`` merged in.  A version that is published already stays as it is.

        ``resolve`` gets the stored rows of all touched buckets together with the new ones and returns one row per key.
        """
        if self.is_published(version):
            return
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        before = self.folders(version - 1)
        touched = [r[0] for r in rows.select(bucket).distinct().collect()]
        stored = self.read_folders(before[b] for b in touched if b in before)
        merged = resolve(rows if stored is None else stored.unionByName(rows))
        run = f"merge={version}-{uuid.uuid4().hex[:8]}"
        # A large bucket is written by several tasks, so that none has to sort a fixed share of the table.
        merged.withColumn("bucket", bucket).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{self.path}/rows/{run}")
        after = before | {b: f"{run}/bucket={b}" for b in touched}
        listed = self.spark.createDataFrame(list(after.items()), "bucket int, folder string").coalesce(1)
        listed.write.mode("append").parquet(f"{self.path}/versions/version={version}")
        self._remove_replaced(before, after)
        self._written |= {after[b] for b in touched}

    def _remove_replaced(self, before: dict[int, str], after: dict[int, str]) -> None:
        """Remove buckets that this object wrote and that neither of the last two versions has."""
        jvm, conf = self.spark._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for folder in self._written - {*before.values(), *after.values()}:
            path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/rows/{folder}")
            path.getFileSystem(conf).delete(path, True)
            self._written.discard(folder)
