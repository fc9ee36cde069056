"""Removal of long repeated strings, found by suffix sorting.

Suffixes that may share a long prefix meet by the anchor of their first ``window`` bytes.  Each task sorts its own by
deep-shallow sorting: multikey quicksort orders them by their first few bytes, and blind tries order the groups that still tie,
whose common prefixes are long.  Neighbours with a common prefix of ``window`` bytes are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from leaselens.llm.anchors import anchor_runs
from leaselens.llm.repeats import CROWDED, SPANS, candidate_runs, distinct_texts, merged, with_content, with_results, with_spans
from leaselens.llm.words import mix

SHALLOW = 32
BYTE_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class BlindTrie:
    """A trie over suffixes cut to ``depth`` bytes that keeps only where they branch.

    A new suffix first follows the branches without looking at the bytes between them, then is compared
    with the one suffix it arrives at, which tells where it belongs.  Equal suffixes share a leaf, a list.
    An inner node is a pair of its depth and its children by their byte there.
    """

    def __init__(self, text: bytes, depth: int):
        self.text, self.depth, self.root = text, depth, None

    def add(self, start: int) -> None:
        own = self.text[start:start + self.depth]
        node = self.root
        if node is None:
            self.root = [start]
            return
        while type(node) is tuple:
            node = node[1].get(own[node[0]]) or next(iter(node[1].values()))
        other = self.text[node[0]:node[0] + self.depth]
        if own == other:
            node.append(start)
            return
        apart = int.from_bytes(own) ^ int.from_bytes(other)
        common = self.depth - (apart.bit_length() + 7) // 8
        parent, node = None, self.root
        while type(node) is tuple and node[0] < common:
            parent, node = node, node[1][own[node[0]]]
        if type(node) is tuple and node[0] == common:
            node[1][own[common]] = [start]
            return
        branch = (common, {other[common]: node, own[common]: [start]})
        if parent is None:
            self.root = branch
        else:
            parent[1][own[parent[0]]] = branch

    def leaves(self) -> Iterator[list[int]]:
        """Groups of equal suffixes in lexicographic order."""
        stack = [self.root]
        while stack:
            node = stack.pop()
            if type(node) is tuple:
                stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]
            else:
                yield node


def sorted_suffixes(text: bytes, starts: np.ndarray, depth: int, shallow: int = SHALLOW) -> list[list[int]]:
    """Suffixes of ``text`` in the order of their first ``depth`` bytes; those that are equal so far form one group.

    The text must reach ``depth`` bytes beyond every start.  Multikey quicksort takes eight bytes at a time as one
    character and sorts all groups of ties at once.
    """
    characters = np.ndarray((max(len(text) - 7, 0),), ">u8", text, strides=(1,))
    order, group = starts, np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))
    for at in range(0, min(shallow, depth - 7), 8):
        character = characters[order[tied] + at].astype(np.uint64)
        by = np.lexsort((character, group[tied]))
        order[tied] = order[tied][by]
        character, own = character[by], group[tied]
        new = np.r_[True, (own[1:] != own[:-1]) | (character[1:] != character[:-1])]
        group[tied] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))] if len(tied) else group[tied]
        tied = tied[~(new & np.r_[new[1:], True])]
    out = []
    ends = np.flatnonzero(np.r_[group[1:] != group[:-1], True]) + 1 if len(starts) else []
    begin = 0
    for end in ends:
        if end - begin == 1:
            out.append([int(order[begin])])
        else:
            trie = BlindTrie(text, depth)
            for start in order[begin:end].tolist():
                trie.add(start)
            out += trie.leaves()
        begin = end
    return out


def repeated_windows(contents: list[bytes], window: int) -> list[tuple[int, int] | None]:
    """First and last start of a ``window``-byte string of each content that another one holds as well."""
    text = b"".join(contents)
    sizes = np.array(list(map(len, contents)))
    begins = np.cumsum(sizes) - sizes
    counts = sizes - window + 1
    owner = np.repeat(np.arange(len(contents)), counts)
    starts = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + begins[owner]
    shared = np.array([s for group in sorted_suffixes(text, starts, window) if len(group) > 1 for s in group], dtype=np.int64)
    first, last = np.full(len(contents), len(text)), np.full(len(contents), -1)
    own = np.searchsorted(begins, shared, side="right") - 1
    np.minimum.at(first, own, shared - begins[own])
    np.maximum.at(last, own, shared - begins[own])
    return [(int(a), int(b)) if b >= 0 else None for a, b in zip(first, last, strict=True)]


def _runs_of(window: int):
    def runs(texts: pa.Array):
        values = texts.cast(pa.binary())
        data = b"".join(values.to_pylist())
        lengths = np.array([len(v.as_buffer()) for v in values], dtype=np.int64)
        return anchor_runs(BYTE_SYMBOLS[np.frombuffer(data, np.uint8)], lengths, window)

    return runs


def _content_of(window: int):
    def content(text: str, runs: list[dict]) -> list[bytes]:
        data = text.encode()
        return [data[r["start"]:r["start"] + r["n"] - 1 + window] for r in runs]

    return content


def _compare(rows: DataFrame, window: int, batch_bytes: int = 4 << 20) -> DataFrame:
    """Spans of the texts ``k`` covered by repeated strings, from runs that arrive sorted by anchor and content."""
    schema = StructType([StructField("k", BinaryType()), StructField("start", IntegerType()), StructField("stop", IntegerType())])

    def table(spans: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*spans, strict=True)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int32(), pa.int32()), strict=True)], names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Of equal contents one is kept for the comparison with others; "waiting" holds [anchor, content, text, start, whether it repeats].
        waiting: list[list] = []
        held = 0

        def settle() -> list[tuple]:
            alone = [i for i, w in enumerate(waiting) if (i and waiting[i - 1][0] == w[0]) or (i + 1 < len(waiting) and waiting[i + 1][0] == w[0])]
            found = dict(zip(alone, repeated_windows([waiting[i][1] for i in alone], window), strict=True)) if alone else {}
            return [(w[2], w[3] + f[0], w[3] + f[1] + window) for i, w in enumerate(waiting) if not w[4] and (f := found.get(i))]

        for batch in batches:
            spans = []
            for h, content, k, start, stop in zip(*(batch.column(c).to_pylist() for c in ("h", "content", "k", "start", "stop")), strict=True):
                if content is None:
                    spans.append((k, start, stop))
                    continue
                last = waiting[-1] if waiting else None
                if last and last[0] == h and last[1] == content:
                    if not last[4]:
                        spans.append((last[2], last[3], last[3] + len(content)))
                        last[4] = True
                    spans.append((k, start, start + len(content)))
                    continue
                if last and last[0] != h and held > batch_bytes:
                    spans += settle()
                    waiting, held = [], 0
                waiting.append([h, content, k, start, False])
                held += len(content)
            yield table(spans)
        yield table(settle())

    return rows.repartition("h").sortWithinPartitions("h", "content").mapInArrow(run, schema)


def remove_repeated_strings(docs: DataFrame, window: int = 200, key: str = "doc_id", text: str = "text",
                            crowded: int = CROWDED) -> DataFrame:
    """Cut out every byte that lies in a ``window``-byte string which starts anywhere else too, in any text or the same one.

    Returns the documents with their other columns and, in place of ``text``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal runs removed), ``kept_sha256`` (of the bytes left, on end) and ``kept`` (their text, without
    characters of which only a part is left).  Repeats are judged on the input, so all occurrences go.
    A NULL text counts as empty; repeated rows are copies of each other.  ``crowded`` bounds the contents compared in one group;
    it changes no result.
    """
    texts = distinct_texts(docs, key, text)
    runs = candidate_runs(texts, _runs_of(window), lambda anchor: F.sum("times").over(anchor) > 1,
                          lambda equal: F.sum("times").over(equal) > 1, F.struct("k", "start"), crowded)
    spans = _compare(with_content(texts, runs, _content_of(window), window), window)
    whole = F.array(F.struct(F.lit(0).alias("start"), F.octet_length("text").alias("stop")))
    covered = with_spans(texts, spans).withColumn(
        "spans", F.when((F.col("copies") > 1) & (F.octet_length("text") >= window), whole).otherwise(F.col("spans")).cast(SPANS))
    return with_results(docs, text, _cut(covered))


def _cut(covered: DataFrame) -> DataFrame:
    schema = StructType([StructField("k", BinaryType()), StructField("n_bytes", LongType()), StructField("n_removed", LongType()),
                         StructField("n_spans", LongType()), StructField("kept", StringType()), StructField("kept_sha256", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k, text, spans in zip(*(batch.column(c).to_pylist() for c in ("k", "text", "spans")), strict=True):
                data, removed = text.encode(), merged(spans)
                edges = [0, *(edge for span in removed for edge in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((k, len(data), len(data) - len(kept), len(removed), kept.decode(errors="ignore"), hashlib.sha256(kept).hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                    pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)], names=schema.names)

    return covered.mapInArrow(run, schema)
