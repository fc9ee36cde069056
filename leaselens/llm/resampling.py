"""Drawing documents so that the sample resembles a target text collection.

Every document is weighted by how much likelier its words and word pairs are in the target than in the corpus, counted in
hashed buckets.  Adding Gumbel noise to the weights and taking the highest sums draws without replacement in
proportion to the weights.  The lowest winning sum is found by quickselect, so only the winners are ever sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import repeat
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from leaselens.llm.rows import annotate, slices
from leaselens.session import cut_lineage

_WORD_BYTES = (digits + ascii_lowercase).encode() + bytes(range(128, 256))
#: Maps A-Z to a-z and every ASCII character but letters and digits to a space.
_FOLD = bytes(b if b in _WORD_BYTES else b + 32 if chr(b) in ascii_uppercase else 32 for b in range(256))
BLOCK_BYTES = 1 << 20
PIVOTS = 16


def feature_checksums(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """For each block of a UTF-8 text, its number of words, and the CRC-32 of every word and every pair of neighbouring words."""
    folded = text.translate(_FOLD)
    at, before = 0, None
    while at < len(folded):
        stop = folded.find(b" ", at + BLOCK_BYTES)
        words = folded[at:stop if stop >= 0 else len(folded)].split()
        at = stop if stop >= 0 else len(folded)
        if words:
            single = list(map(zlib.crc32, words))
            spaced = list(map(zlib.crc32, repeat(b" "), single))
            # A checksum can be continued, so a pair costs no more than its second word.
            pairs = map(zlib.crc32, words[1:], spaced) if before is None else map(zlib.crc32, words, [before, *spaced])
            before = spaced[-1]
            yield len(words), np.array([*single, *pairs], np.int64)


def bucket_counts(texts: DataFrame, text: str, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(text).cast(pa.binary()):
                for _, checksums in feature_checksums(value.as_py() or b""):
                    counts += np.bincount(checksums % buckets, minlength=buckets)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], names=["bucket", "n"])

    found = texts.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"]] = found["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed frequency in the target to that in the corpus, in thousandths, rounded down."""
    s, t, buckets = corpus.astype(float), target.astype(float), len(corpus)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def _weigh(text: str | None, gains: np.ndarray) -> tuple[int, int, int]:
    """Number of words and of features, and the mean gain of the features, rounded down."""
    words = features = total = 0
    for count, checksums in feature_checksums((text or "").encode()):
        words += count
        features += len(checksums)
        total += int(gains[checksums % len(gains)].sum())
    return words, features, total // features if features else 0


def gumbel_noise(key: str, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, from a hash of the seed and the key."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0))))


def kth_smallest(rows: DataFrame, place: str, k: int, pivots: int = PIVOTS) -> Column:
    """The value of ``place`` that ``k`` rows do not exceed, for values that are all different.

    Each round draws random pivots from the rows still in question and counts exactly how many rows lie before each.  The
    nearest pivots on either side bound the next round.
    """
    kind = rows.schema[place].dataType
    literal = lambda value: F.struct(*[F.lit(value[f.name]).cast(f.dataType).alias(f.name) for f in kind])
    low = high = None
    passed, turn = 0, 0
    while True:
        inside = rows
        if low is not None:
            inside = inside.where(F.col(place) > literal(low))
        if high is not None:
            inside = inside.where(F.col(place) < literal(high))
        drawn = inside.agg(*[F.min_by(place, F.xxhash64(place, F.lit(turn), F.lit(i))) for i in range(pivots)]).first()
        before = inside.agg(*[F.count_if(F.col(place) < literal(p)) for p in drawn]).first()
        ranked = sorted(zip((passed + b + 1 for b in before), range(pivots), strict=True))
        if exact := [i for rank, i in ranked if rank == k]:
            return literal(drawn[exact[0]])
        if below := [r for r in ranked if r[0] < k]:
            passed, low = below[-1][0], drawn[below[-1][1]]
        if above := [r for r in ranked if r[0] > k]:
            high = drawn[above[0][1]]
        turn += 1


def with_ranks(rows: DataFrame, place: str) -> DataFrame:
    """Rows numbered from 1 in the order of ``place``, in ``rank``, without bringing them together in one task."""
    row = F.monotonically_increasing_id()
    ordered = cut_lineage(rows.orderBy(place).withColumn("_row", row))
    part = F.shiftright("_row", 33)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sorted rows.
    starts = ordered.groupBy(part.alias("_part")).count().select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    joined = ordered.withColumn("_part", part).join(F.broadcast(starts), "_part")
    return joined.withColumn("rank", F.col("_before") + F.col("_row").bitwiseAND((1 << 33) - 1) + 1).drop("_row", "_part", "_before")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000, seed: int = 7,
             key: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words so that they resemble the texts of ``target``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased; features are words and pairs of
    neighbouring words.  One row per document: ``key``, ``n_features``, ``weight`` (mean gain of its features), ``score`` (with
    noise) and ``rank`` among those drawn, by falling score, then by rising key, from 1; NULL if not drawn.

    A NULL or empty text has no features and weight 0.  A NULL key comes after all others of its score.  Repeated rows are
    drawn one by one.
    """
    gains = bucket_gains(bucket_counts(docs, text, buckets), bucket_counts(target, text, buckets))
    fields = [StructField(n, LongType()) for n in ("n_words", "n_features", "weight")]
    own = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    weighed = annotate(own, "text", lambda: lambda texts: list(zip(*(_weigh(t, gains) for t in texts), strict=True)), fields)
    score = F.col("weight") + gumbel_noise("key", seed)
    scored = weighed.select("key", "n_words", "n_features", "weight", score.alias("score"), F.monotonically_increasing_id().alias("_row"))
    scored = cut_lineage(scored.withColumn("place", F.struct((-F.col("score")).alias("score"), F.col("key").isNull().alias("blank"), "key", "_row")).drop("_row"))
    in_question = F.col("n_words") >= least_words
    k = percent * scored.where(in_question).count() // 100
    won = in_question & (F.col("place") <= kth_smallest(scored.where(in_question), "place", k)) if k else F.lit(False)
    ranked = with_ranks(scored.where(won), "place").unionByName(scored.where(~won).withColumn("rank", F.lit(None).cast("long")))
    return ranked.select(F.col("key").alias(key), "n_features", "weight", "score", "rank")
