"""Near-duplicate documents: candidates by min-max hashing, exact confirmation on whole shingle sets.

Candidates that share a band form clusters.  Comparing all pairs of a large cluster would not scale, and comparing
each member with one of them would miss links.  Both are avoided by looking at differences.  Let d(x) be the
symmetric difference between the set x and any fixed set.  Two members whose d(x) and d(y) are disjoint are similar
exactly if f(x) + f(y) <= 0, where f(x) = |d(x)| - t|x| and t = (1 - s) / (1 + s) for the similarity s.  So each of
them is similar to the member with the least f as well, and comparing every member with that one, the hub, finds their
component.  Only members that are not similar to the hub can have links that this misses.  They are compared with
all others of their cluster, in blocks, each in one task that returns components and no pairs.
"""

from __future__ import annotations

import functools
import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from leaselens.llm.components import connected_components
from leaselens.llm.repeats import text_digest
from leaselens.llm.rows import annotate
from leaselens.llm.words import mix, word_hashes
from leaselens.session import cut_lineage

HASHES_PER_BAND = 4
#: Up to this size, all members of a group are compared in one task.
SMALL_GROUP = 256


def band_count(percent: int, missed: float = 1e-5) -> int:
    """Bands at which two sets of the given similarity share none with a probability of at most ``missed``."""
    return math.ceil(math.log(missed) / math.log1p(-((percent / 100) ** (2 * HASHES_PER_BAND)) + 1e-9))


def shingle_sets(texts: list[str | None], size: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words; a shorter text is one run, one without words has none."""
    hashes, counts = word_hashes(pa.array(texts, pa.string()), lower=True)
    ends = np.cumsum(counts)
    runs = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for i in range(size):
        runs = mix(runs + hashes[i:len(hashes) - size + 1 + i]) if len(runs) else runs
    sets = []
    for start, end in zip((ends - counts).tolist(), ends.tolist(), strict=True):
        if end - start >= size:
            sets.append(np.unique(runs[start:end - size + 1]))
        else:
            whole = np.zeros(min(end - start, 1), np.uint64)
            for word in hashes[start:end]:
                whole = mix(whole + word + np.uint64(1))
            sets.append(whole)
    return sets


def band_keys(sets: list[np.ndarray], bands: int, seed: int = 11) -> np.ndarray:
    """One key per band for each non-empty set, from the smallest and the largest value under each hash function."""
    factors = np.random.default_rng(seed).integers(1, 1 << 63, bands * HASHES_PER_BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    keys = np.zeros((len(sets), bands), np.uint64)
    for i, factor in enumerate(factors):
        band = i // HASHES_PER_BAND
        hashed = values * factor
        keys[:, band] = mix(keys[:, band] + np.minimum.reduceat(hashed, starts) + np.uint64(band))
        keys[:, band] = mix(keys[:, band] + np.maximum.reduceat(hashed, starts))
    return keys


def _set_id(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _signatures(shingle_words: int, n_bands: int):
    def compute(texts):
        sets = shingle_sets(texts, shingle_words)
        bands: list = [None] * len(sets)
        filled = [i for i, s in enumerate(sets) if len(s)]
        if filled:
            for i, keys in zip(filled, band_keys([sets[i] for i in filled], n_bands).view(np.int64).tolist(), strict=True):
                bands[i] = keys
        return list(map(len, sets)), [_set_id(s) if len(s) else None for s in sets], bands

    return compute


def _whole_sets(shingle_words: int):
    def compute(texts):
        sets = shingle_sets(texts, shingle_words)
        return list(map(_set_id, sets)), [s.view(np.int64) for s in sets]

    return compute


def _difference(a: str | Column, b: str | Column) -> Column:
    """Symmetric difference of two arrays without repeated values."""
    return F.concat(F.array_except(a, b), F.array_except(b, a))


def _compare_with_hub(groups: DataFrame, percent: int) -> DataFrame:
    """Compare every member of a group with the one of the least f.

    ``groups`` holds, by group ``g``, sets ``x`` of ``n`` shingles with their difference ``diff`` from a set that is
    the same throughout the group.  Appends ``hub``, whether both are similar (``linked``), and the group's size.
    A pair is settled by that, so its differences are dropped.
    """
    f = F.size("diff") * (100 + percent) - F.col("n") * (100 - percent)
    hubs = groups.groupBy("g").agg(F.min_by(F.struct("x", "n", "diff"), F.struct(f, "x")).alias("h"), F.count("*").alias("members"))
    apart, total = F.size(_difference("diff", "h.diff")), F.col("n") + F.col("h.n")
    # Sets of a and b shingles that differ in d of them share (a + b - d) / 2 out of (a + b + d) / 2.
    linked = 100 * (total - apart) >= percent * (total + apart)
    kept = F.when(F.col("members") > 2, F.col("diff")).alias("diff")
    return groups.join(hubs, "g").select("g", "x", "n", kept, "members", F.col("h.x").alias("hub"), linked.alias("linked"))


def _unsettled(compared: DataFrame) -> DataFrame:
    """Members of groups of three or more in which some member is not similar to the hub."""
    open_groups = compared.groupBy("g").agg(F.min("linked").alias("settled")).where("not settled").select("g")
    return compared.where("members > 2").join(open_groups, "g").drop("hub")


def _compare_all(small: DataFrame, percent: int) -> DataFrame:
    """Links between all similar members of groups of at most ``SMALL_GROUP``: each member with one of its component."""
    schema = StructType([StructField("a", BinaryType()), StructField("b", BinaryType())])

    def compare(group: pa.Table) -> pa.Table:
        x, n = group["x"].to_pylist(), group["n"].to_numpy()
        diffs = group["diff"].combine_chunks()
        sizes = diffs.value_lengths().to_numpy()
        _, shingle = np.unique(diffs.flatten().to_numpy(), return_inverse=True)
        member = np.repeat(np.arange(len(x)), sizes)
        shared = np.zeros((len(x), len(x)))
        order = np.argsort(shingle, kind="stable")
        member, shingle = member[order], shingle[order]
        width = 1 << 15
        for at in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, width):
            low, high = np.searchsorted(shingle, [at, at + width])
            holds = np.zeros((len(x), width), np.float32)
            holds[member[low:high], shingle[low:high] - at] = 1
            shared += holds @ holds.T
        apart, total = sizes[:, None] + sizes - 2 * shared, n[:, None] + n
        linked = 100 * (total - apart) >= percent * (total + apart)
        label, before = np.arange(len(x)), None
        while before is None or (label != before).any():
            before, label = label, np.where(linked, label, len(x)).min(axis=1)
        return pa.table({"a": pa.array(x, pa.binary()), "b": pa.array([x[i] for i in label], pa.binary())})

    return small.select("g", "x", "n", "diff").groupBy("g").applyInArrow(compare, schema).where("a != b")


def _centred(groups: DataFrame) -> DataFrame:
    """Take the differences from the set of all shingles that more than half of a group's members have."""
    common = (groups.select("g", "members", F.explode("diff").alias("e")).groupBy("g", "e")
              .agg(F.count("*").alias("held"), F.first("members").alias("members")).where("2 * held > members")
              .groupBy("g").agg(F.collect_list("e").alias("common")))
    centre = F.coalesce("common", F.array().cast("array<bigint>"))
    return groups.join(common, "g", "left").select("g", "x", "n", _difference("diff", centre).alias("diff"))


def _in_blocks(groups: DataFrame) -> DataFrame:
    """Split large groups so that each member that is not similar to the hub meets all others in some small group."""
    block = SMALL_GROUP // 2
    sizes = groups.groupBy("g").agg(F.ceil(F.count("*") / block).alias("blocks"), F.ceil(F.count_if(~F.col("linked")) / block).alias("open_blocks"))
    rows = groups.join(sizes, "g")

    def dealt(frame: DataFrame, own: str, other: str) -> DataFrame:
        own_block, others = F.pmod(F.xxhash64("x"), own), F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        frame = frame.withColumn("own", own_block).withColumn("other", others)
        first, second = ("own", "other") if own == "blocks" else ("other", "own")
        return frame.select(F.concat_ws("/", "g", first, second).alias("g"), "x", "n", "diff")

    return dealt(rows, "blocks", "open_blocks").union(dealt(rows.where("not linked"), "open_blocks", "blocks"))


def similar_sets(clusters: DataFrame, percent: int) -> DataFrame:
    """Links ``a``-``b`` that join all similar sets of each cluster, directly or through others.

    ``clusters`` holds sets ``x`` of ``n`` shingles, given whole in ``diff``, by cluster ``g``, the name of one of its sets.
    """
    pivots = clusters.where(F.hex("x") == F.col("g")).groupBy("g").agg(F.first("diff").alias("pivot"))
    groups = clusters.join(pivots, "g").select("g", "x", "n", _difference("diff", "pivot").alias("diff"))
    compared = cut_lineage(_compare_with_hub(groups, percent))
    rest = cut_lineage(_unsettled(compared))
    centred = cut_lineage(_compare_with_hub(_centred(rest.where(F.col("members") > SMALL_GROUP)), percent))
    return functools.reduce(DataFrame.union, [
        _hub_links(compared), _compare_all(rest.where(F.col("members") <= SMALL_GROUP), percent),
        _hub_links(centred), _compare_all(_in_blocks(_unsettled(centred)), percent)])


def _hub_links(compared: DataFrame) -> DataFrame:
    return compared.where("linked and x != hub").select(F.col("x").alias("a"), F.col("hub").alias("b"))


def near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    One row per document: ``key``, ``n_shingles``, ``component_id`` (smallest key among all documents that links
    lead to), ``kept`` (whether that is its own), ``group_id`` (names the component; NULL for texts that are linked with
    nothing because they are blank) and ``digest`` (MD5 of the text, to tell rows of one key apart).  Words are compared without regard to the case of A-Z.
    A NULL or blank text has no shingles and is linked with nothing.  A NULL key counts as larger than any other,
    so such a document is only kept where no other of its component has a key.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), text_digest(text).alias("digest"))
    rows = cut_lineage(annotate(texts, "text", lambda: _signatures(shingle_words, band_count(percent)), [
        StructField("n", LongType()), StructField("x", BinaryType()), StructField("bands", ArrayType(LongType()))]).drop("text"))
    sets = rows.where("x is not null").groupBy("x").agg(F.min("key").alias("key"), F.first("bands").alias("bands"))
    bands = sets.select("x", F.explode("bands").alias("band")).repartition("band")
    shared = bands.groupBy("band").agg(F.min("x").alias("b"), F.count("*").alias("held")).where("held > 1")
    clusters = connected_components(bands.join(shared, "band").select(F.col("x").alias("a"), "b"))
    wanted = sets.select("x", "key").join(clusters.withColumnRenamed("node", "x"), "x").withColumnRenamed("key", "first_key")
    whole = annotate(texts.join(wanted, F.col("key").eqNullSafe(F.col("first_key"))).select("text", "x", F.hex("root").alias("g")),
                     "text", lambda: _whole_sets(shingle_words), [StructField("own", BinaryType()), StructField("diff", ArrayType(LongType()))])
    whole = cut_lineage(whole.where("own = x").select("g", "x", F.size("diff").cast("long").alias("n"), "diff"))
    roots = connected_components(similar_sets(whole, percent)).withColumnRenamed("node", "x")
    labelled = rows.drop("bands").join(roots, "x", "left").withColumn("root", F.coalesce("root", "x"))
    smallest = labelled.where("root is not null").groupBy("root").agg(F.min("key").alias("low"))
    component = F.when(F.col("root").isNull(), F.col("key")).otherwise(F.col("low"))
    return labelled.join(smallest, "root", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.col("key").eqNullSafe(component).alias("kept"), F.col("root").alias("group_id"), "digest")
