"""Running a function over whole texts inside Spark tasks, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: str, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose values of ``column`` add up to about ``slice_bytes``; a longer value is alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + slice_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def annotate(frame: DataFrame, column: str, make: Callable[[], Callable], fields: list[StructField]) -> DataFrame:
    """Keep every row and column of ``frame`` and append ``fields``, computed from the text in ``column``.

    ``make`` runs once per task and returns a function from a list of texts (``None`` for NULL) to one
    sequence per field.  A column of ``frame`` with the name of a new field is replaced by it.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in frame.schema if f.name.lower() not in new or f.name == column]
    hidden = column.lower() in new
    schema = StructType([f for f in kept if not (hidden and f.name == column)] + fields)
    names = [f.name for f in schema]
    types = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch, column):
                found = compute(part.column(column).to_pylist())
                old = [part.column(n) for n in names[: len(names) - len(fields)]]
                yield pa.RecordBatch.from_arrays(
                    old + [pa.array(v, type=t) for v, t in zip(found, types, strict=True)], names=names)

    return frame.select(*[f"`{f.name}`" for f in kept]).mapInArrow(run, schema)


def bounded_sample(frame: DataFrame, rows: int, key: str) -> DataFrame:
    """About ``rows`` rows of ``frame`` (all of them, if there are fewer), chosen by a hash of ``key``."""
    total = frame.select(key).count()
    if total <= rows:
        return frame
    grain = 1 << 30
    return frame.where(F.pmod(F.xxhash64(F.lit(17), F.col(key)), F.lit(grain)) < int(grain * rows / total))


def sample_of_each(frame: DataFrame, rows: int, label: str) -> DataFrame:
    """About ``rows`` rows of each value of ``label`` (all of them, if it has fewer), chosen by a hash of the whole row.

    Rows without a label are left out.
    """
    grain = 1 << 30
    # Only labels with more than ``rows`` rows are broadcast; the others are whole.
    frequent = frame.groupBy(F.col(label).alias("_label")).agg(F.count("*").alias("_total")).where(F.col("_total") > rows)
    place = F.pmod(F.xxhash64(F.lit(17), *[F.col(f"`{c}`") for c in frame.columns]), F.lit(grain))
    joined = frame.where(F.col(label).isNotNull()).join(F.broadcast(frequent), F.col(label) == F.col("_label"), "left")
    return joined.where(F.col("_total").isNull() | (place < F.lit(grain * rows) / F.col("_total"))).drop("_label", "_total")
