"""Removal of passages that an earlier document has, by relative Lempel-Ziv parsing.

The reference blocks are the passages of documents with smaller keys.  A passage and the blocks that may
hold the same words meet by anchor.  There it is parsed greedily into the longest factors that a block continues, and
after each factor the parse goes on with the first window that crosses the factor's end, so that no shared window
between two factors is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from leaselens.llm.anchors import anchor_runs
from leaselens.llm.repeats import CROWDED, LAST, candidate_runs, distinct_texts, merged, with_content, with_results, with_spans
from leaselens.llm.words import word_hashes


class ReferenceBlocks:
    """Passages of earlier documents, indexed by the first place of every window of ``least`` words."""

    def __init__(self, least: int):
        self.least = least
        self.places: dict[tuple[bytes, ...], tuple[list[bytes], int]] = {}

    def add(self, words: list[bytes]) -> None:
        for at in range(len(words) - self.least + 1):
            self.places.setdefault(tuple(words[at:at + self.least]), (words, at))

    def factors(self, words: list[bytes]) -> list[tuple[int, int]]:
        """Start and end of the factors of at least ``least`` words that some block holds."""
        found, at, least = [], 0, self.least
        while at + least <= len(words):
            place = self.places.get(tuple(words[at:at + least]))
            if place is None:
                at += 1
                continue
            block, there = place
            end, there = at + least, there + least
            while end < len(words) and there < len(block) and words[end] == block[there]:
                end, there = end + 1, there + 1
            found.append((at, end))
            at = end - least + 1
        return found


def _runs_of(least: int):
    def runs(texts: pa.Array):
        return anchor_runs(*word_hashes(texts), least)

    return runs


def _content_of(least: int):
    def content(text: str, runs: list[dict]) -> list[bytes]:
        words = text.encode().split()
        return [b" ".join(words[r["start"]:r["start"] + r["n"] - 1 + least]) for r in runs]

    return content


def _parse(rows: DataFrame, least: int) -> DataFrame:
    """Factors found in each text ``k``, from passages that arrive sorted by anchor and owner (``low``)."""
    schema = StructType([StructField("k", BinaryType()), StructField("start", IntegerType()), StructField("stop", IntegerType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, owner, blocks, own = None, None, ReferenceBlocks(least), set()
        for batch in batches:
            spans = [], [], []
            columns = (batch.column(c).to_pylist() for c in ("h", "low", "content", "k", "start", "more", "stop"))
            for h, low, content, k, start, more, stop in zip(*columns, strict=True):
                if content is None:
                    spans[0].append(k)
                    spans[1].append(start)
                    spans[2].append(stop)
                    continue
                if h != anchor:
                    anchor, owner, blocks, own = h, low, ReferenceBlocks(least), set()
                elif low != owner:
                    for passage in own:
                        blocks.add(passage.split(b" "))
                    owner, own = low, set()
                factors = blocks.factors(content.split(b" ")) if blocks.places else []
                for a, b in factors:
                    spans[0].append(k)
                    spans[1].append(start + a)
                    # A factor is no shorter than the distance at which a run follows itself, so its repetitions join up.
                    spans[2].append(start + more + b)
                own.add(content)
            yield pa.RecordBatch.from_arrays([pa.array(spans[0], pa.binary()), pa.array(spans[1], pa.int32()), pa.array(spans[2], pa.int32())], names=schema.names)

    return rows.repartition("h").sortWithinPartitions("h", "low").mapInArrow(run, schema)


def remove_earlier_passages(docs: DataFrame, least: int = 13, key: str = "doc_id", text: str = "text",
                            crowded: int = CROWDED) -> DataFrame:
    """Cut out every word in a run of ``least`` words that also starts in a document with a smaller key.

    Returns the documents with their other columns and, in place of ``text``, ``n_words``, ``n_removed``, ``kept``
    (the words left, joined by one space) and ``kept_sha256``.  Passages are judged on the input, not on what is left.  Words are runs of characters other than ASCII
    white space.  A NULL text has no words.  A NULL key counts as larger than every other.  Rows that repeat a key
    are no earlier than each other.  ``crowded`` bounds the contents compared in one group; it changes no result.
    """
    texts = distinct_texts(docs, key, text)
    runs = candidate_runs(texts, _runs_of(least), lambda anchor: F.min("low").over(anchor) < F.max("low").over(anchor),
                          lambda equal: F.min("low").over(equal) < F.col("low"), F.col("low"), crowded)
    spans = _parse(with_content(texts, runs, _content_of(least), least), least)
    found = with_results(docs, text, _cut(with_spans(texts, spans)))
    # A later copy of a whole text loses all its words, unless the text is shorter than a passage.
    copied = (F.coalesce(F.col(key).cast("long"), F.lit(LAST)) > F.col("low")) & (F.col("n_words") >= least)
    return found.withColumns({
        "n_removed": F.when(copied, F.col("n_words")).otherwise(F.col("n_removed")),
        "kept": F.when(copied, "").otherwise(F.col("kept")),
        "kept_sha256": F.when(copied, hashlib.sha256().hexdigest()).otherwise(F.col("kept_sha256"))}).drop("low")


def _cut(found: DataFrame) -> DataFrame:
    schema = StructType([StructField("k", BinaryType()), StructField("low", LongType()), StructField("n_words", LongType()),
                         StructField("n_removed", LongType()), StructField("kept", StringType()), StructField("kept_sha256", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k, low, text, spans in zip(*(batch.column(c).to_pylist() for c in ("k", "low", "text", "spans")), strict=True):
                words = text.encode().split()
                edges = [0, *(edge for span in merged(spans) for edge in span), len(words)]
                left = [w for a, b in zip(edges[::2], edges[1::2], strict=True) for w in words[a:b]]
                kept = b" ".join(left)
                rows.append((k, low, len(words), len(words) - len(left), kept.decode(), hashlib.sha256(kept).hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                    pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)], names=schema.names)

    return found.mapInArrow(run, schema)
