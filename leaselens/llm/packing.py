"""Packing documents into training sequences of fixed length by bounded-space best fit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from leaselens.llm.rows import slices
from leaselens.llm.tokens import encode, load_encoding


class OpenSequences:
    """Best fit with at most ``limit`` open sequences.

    Bit ``f`` of ``free`` is set while an open sequence has ``f`` places left, so the tightest one that
    takes a piece is the lowest bit at or above its length.  When a further sequence is needed at the
    limit, the fullest open one closes.
    """

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.free, self.open, self.count = 0, 0, 0
        self.by_free: dict[int, list[int]] = {}

    def _put(self, sequence: int, free: int) -> None:
        if free:
            self.by_free.setdefault(free, []).append(sequence)
            self.free |= 1 << free
            self.open += 1

    def _take(self, free: int) -> int:
        sequences = self.by_free[free]
        sequence = sequences.pop()
        if not sequences:
            self.free ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Number of the sequence that takes a piece of ``length``, and the piece's offset in it."""
        fitting = self.free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open == self.limit and length < self.capacity:
                self._take((self.free & -self.free).bit_length() - 1)
            sequence, free = self.count, self.capacity
            self.count += 1
        self._put(sequence, free - length)
        return sequence, self.capacity - free


def piece_lengths(total: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: whole if it fits, else full pieces after a first one with the rest."""
    full, rest = divmod(total, capacity)
    return [rest] * bool(rest) + [capacity] * full


def pack(docs: DataFrame, ranks: str, capacity: int = 1024, end_id: int = 2, open_sequences: int = 1024,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, close it with ``end_id`` and pack all pieces into sequences of ``capacity`` tokens.

    Only documents longer than a sequence are cut.  One row per piece: ``key``, ``piece`` (from 0), ``start``
    (ids of the document before it), ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers),
    ``sequence_id`` and ``offset``; the pieces of a sequence follow each other without gaps.  Each task packs its own rows as
    they come, so nothing is shuffled, and at most ``open_sequences`` per task stay short of full.
    A NULL or empty text is a document of ``end_id`` alone; repeated rows and NULL keys are packed like others.
    """
    schema = StructType([docs.schema[key], StructField("piece", IntegerType()), StructField("start", LongType()),
                         StructField("length", LongType()), StructField("ids_crc32", LongType()),
                         StructField("sequence_id", LongType()), StructField("offset", LongType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks)
        bins = OpenSequences(capacity, open_sequences)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch, text):
                rows, source = [], []
                for i, value in enumerate(part.column(text).to_pylist()):
                    ids = np.array([*encode(encoding, value or ""), end_id], dtype="<u4")
                    start = 0
                    for n, length in enumerate(piece_lengths(len(ids), capacity)):
                        sequence, offset = bins.place(length)
                        rows.append((n, start, length, zlib.crc32(ids[start:start + length].tobytes()), first + sequence, offset))
                        source.append(i)
                        start += length
                keys = part.column(key).take(pa.array(source))
                yield pa.RecordBatch.from_arrays(
                    [keys, *(pa.array(v, type=f.type) for v, f in zip(zip(*rows, strict=True), list(arrow)[1:], strict=True))],
                    names=arrow.names)

    return docs.select(key, text).mapInArrow(run, schema)
