"""Text that repeats across a corpus: finding windows that may be equal, and applying what was found to the texts.

The plan is the same for bytes and for words.  Every distinct text goes to one partition by its digest.  Runs of windows
are counted by anchor, and those whose anchor occurs once are dropped with a few bytes each.  Of runs with equal content (by
128 bits of hashes), one carries it to the task that compares the windows of an anchor.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from leaselens.llm.rows import slices

LAST = (1 << 63) - 1
#: An anchor with more different contents than this is split, so that a task compares no more than these at once.
CROWDED = 4096
SPAN = StructType([StructField("start", IntegerType()), StructField("stop", IntegerType())])


def text_digest(text: str) -> Column:
    """128-bit digest that stands for a text; NULL counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))


def distinct_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row per distinct text: digest ``k``, ``text``, smallest key ``low`` (NULL keys count as the largest number) and ``copies``."""
    rows = docs.select(text_digest(text).alias("k"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       F.coalesce(F.col(key).cast("long"), F.lit(LAST)).alias("low"))
    return rows.groupBy("k").agg(F.first("text").alias("text"), F.min("low").alias("low"), F.count("*").alias("copies"))


def candidate_runs(texts: DataFrame, runs_of: Callable, repeats: Callable[[Window], Column], whole: Callable[[Window], Column],
                   first: Column, crowded: int = CROWDED) -> DataFrame:
    """For each text ``k``, the list ``runs`` of its anchor runs whose anchor fulfils ``repeats``, a condition over all its runs.

    ``runs_of`` maps an array of texts to the arrays that ``anchor_runs`` returns.  ``whole`` is a condition over all runs of
    equal content that tells whether all of a run is found without looking at others.  Of runs with equal content, only those
    with the smallest ``first`` are ``shown`` to others.  ``split`` marks those whose anchor has over ``crowded`` of them.
    """
    names = ["k", "low", "h", "c", "start", "n", "times"]
    schema = StructType([StructField("k", BinaryType()), StructField("low", LongType()), StructField("h", LongType()), StructField("c", LongType()),
                         StructField("start", IntegerType()), StructField("n", IntegerType()), StructField("times", IntegerType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                owner, start, n, h, c, times = runs_of(part.column("text"))
                own = part.select(["k", "low"]).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([own.column("k"), own.column("low"), pa.array(h), pa.array(c), pa.array(start, pa.int32()),
                                                  pa.array(n, pa.int32()), pa.array(times, pa.int32())], names=names)

    # All windows share the exchange by anchor, since the first one needs it.
    anchor, equal = Window.partitionBy("h"), Window.partitionBy("h", "c")
    found = (texts.mapInArrow(run, schema).withColumn("repeats", repeats(anchor)).where("repeats")
             .withColumns({"whole": whole(equal), "shown": first == F.min(first).over(equal)})
             .withColumn("split", F.sum(F.col("shown").cast("int")).over(anchor) > crowded))
    return found.groupBy("k").agg(F.collect_list(F.struct("h", "start", "n", "times", "whole", "shown", "split")).alias("runs"))


def with_content(texts: DataFrame, runs: DataFrame, content_of: Callable[[str, list[dict]], list[bytes]], window: int) -> DataFrame:
    """What is known of the candidate runs, in rows of two kinds.

    Runs that are found whole have their ``start`` and ``stop`` in the text ``k`` and no content.  Runs that are shown have ``h``,
    ``low``, ``k``, ``start``, their ``content``, and ``more``, how far on the last repetition begins.  Those of a crowded anchor
    are split into single windows, each with a key of its own, so that an anchor in very many contexts is no single group.
    """
    schema = StructType([StructField("h", LongType()), StructField("low", LongType()), StructField("k", BinaryType()), StructField("start", IntegerType()),
                         StructField("content", BinaryType()), StructField("more", IntegerType()), StructField("stop", IntegerType())])

    def rows_of(k: bytes, low: int, text: str, found: list[dict]) -> Iterator[tuple]:
        shown = []
        for r in found:
            more = r["n"] * (r["times"] - 1)
            if r["whole"]:
                # These meet nobody, so they are spread over all tasks.
                yield int.from_bytes(k[:8], signed=True) ^ r["start"], low, k, r["start"], None, more, r["start"] + more + r["n"] - 1 + window
            if r["shown"]:
                r["more"] = more
                shown += [r | {"start": r["start"] + i, "n": 1} for i in range(r["n"])] if r["split"] else [r]
        for r, content in zip(shown, content_of(text, shown) if shown else (), strict=True):
            yield r["h"] ^ zlib.crc32(content) if r["split"] else r["h"], low, k, r["start"], content, r["more"], None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                columns = (part.column(c).to_pylist() for c in ("k", "low", "text", "runs"))
                rows = (row for k, low, text, found in zip(*columns, strict=True) if found for row in rows_of(k, low, text, found))
                # A text's runs may hold far more than the text once they are split, so they leave in blocks.
                while block := list(itertools.islice(rows, 20_000)):
                    yield pa.RecordBatch.from_arrays([pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(zip(*block, strict=True), schema, strict=True)],
                                                     names=schema.names)

    # A left join leaves the texts' side as it is everywhere, so all steps share one exchange of the texts.
    return texts.join(runs, "k", "left").select("k", "text", "low", "copies", "runs").mapInArrow(run, schema)


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Every distinct text with the list ``spans`` of what was found in it (NULL if nothing)."""
    lists = spans.groupBy("k").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return texts.join(lists, "k", "left").select("k", "text", "low", "copies", "spans")


def with_results(docs: DataFrame, text: str, results: DataFrame) -> DataFrame:
    """Documents with the results of their text, found by its digest ``k``; results replace ``text`` and columns of their names."""
    taken = {text.lower(), *(c.lower() for c in results.columns)}
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in taken]
    return docs.select(text_digest(text).alias("k"), *others).join(results, "k").drop("k")


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(stop, out[-1][1])
        else:
            out.append((start, stop))
    return out


SPANS = ArrayType(SPAN)
