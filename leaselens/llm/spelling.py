"""Spelling variants: rare words that differ from a much more frequent one by a single letter.

Words meet in groups that share all letters but those of one zone, the half of the word in which the first difference
lies.  The task of a group keeps a bit-sliced index of it: for each position and letter, the set of words with that letter
there, one bit a word.  Following the letters of a word, a few operations on whole sets update the words that agree so
far and those with one letter replaced, added or missing.  Bits are ordered by frequency, so the lowest bit of the final set is
the most frequent near word and no pair is ever written out.

A group that is too large for one task is dealt out again with a zone for each single position.  As all other letters are
shared then, a group has no more words than there are letters for two places, however large the vocabulary is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaselens.llm.rows import slices
from leaselens.session import cut_lineage

#: Letters of a word once A-Z are lower-cased.
LETTERS = "a-zÀ-ÿ"
#: Words of one group that a single task compares.
GROUP_WORDS = 1 << 14
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 200_000


def count_words(docs: DataFrame, text: str = "text", least_length: int = 7) -> DataFrame:
    """``word`` and ``n``: how often each run of at least ``least_length`` letters occurs in all texts, with A-Z lower-cased."""
    runs = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def counted() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(held, pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])
            held.clear()
            return out

        for batch in batches:
            for part in slices(batch, text):
                for value in pc.ascii_lower(part.column(text)):
                    held.update(m[0] for m in runs.finditer(value.as_py() or ""))
                if len(held) >= HELD_WORDS:
                    yield counted()
        yield counted()

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_in_group(cores: list[str], size: int, open_end: bool) -> list[tuple[int, int, int]]:
    """For each core with near ones in its group: its place, their number and the place of the first.

    Cores have ``size`` letters or one more.  Two are near if they differ by one replaced letter, or if one has a letter more.
    Unless the end is open, something follows that all share, so a letter more at the very end counts in another group.
    """
    index: list[dict[str, int]] = [{} for _ in range(size + 2)]
    lengths = [0, 0]
    for i, core in enumerate(cores):
        lengths[len(core) - size] |= 1 << i
        for letters, letter in zip(index, core, strict=False):
            letters[letter] = letters.get(letter, 0) | 1 << i
    short, long = lengths
    every = short | long
    found = []
    for i, core in enumerate(cores):
        same, replaced, added, missing = every, 0, 0, 0
        if len(core) == size:
            for at, letter in enumerate(core):
                here = index[at].get(letter, 0)
                differ = same & ~here
                replaced = replaced & here | differ
                added = (added | differ) & index[at + 1].get(letter, 0)
                same &= here
            near = replaced & short | (added | same if open_end else added) & long
        else:
            for at, letter in enumerate(core):
                here = index[at].get(letter, 0)
                missing = missing & index[at - 1].get(letter, 0) | (same & ~here if at < size or open_end else 0)
                same &= here
            near = missing & short
        if near:
            found.append((i, near.bit_count(), (near & -near).bit_length() - 1))
    return found


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows that come in the order of ``key``, cut so that no group is parted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key)
        changes = np.flatnonzero(pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False))
        if held and batch.num_rows and not len(changes) and keys[0] == held[-1].column(key)[0]:
            held.append(batch)
        elif batch.num_rows:
            cut = int(changes[-1]) + 1 if len(changes) else 0
            if held or cut:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_groups(batches, "g"):
        table = table.combine_chunks()
        keys, cores = table["g"].combine_chunks(), table["core"].to_pylist()
        sizes, ends = table["size"].to_pylist(), table["open_end"].to_pylist()
        starts = [0, *(np.flatnonzero(pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)) + 1).tolist(), len(cores)]
        rows = [(start + i, near, start + first) for start, stop in zip(starts, starts[1:], strict=False) if stop - start > 1
                for i, near, first in near_in_group(cores[start:stop], sizes[start], ends[start])]
        own, near, first = (pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else ([], [], [])))
        yield pa.RecordBatch.from_arrays([*(c.combine_chunks() for c in (table["word"].take(own), table["n"].take(own))), near,
                                          *(c.combine_chunks() for c in (table["n"].take(first), table["word"].take(first)))],
                                         names=["word", "n", "near", "form_n", "form"])


def _in_zones(words: DataFrame, zones: Column) -> DataFrame:
    """A row for each word and zone: its group ``g``, and the letters that are free there.

    A zone (``size``, ``start``, ``stop``) is for pairs whose shorter word has ``size`` letters and whose first difference
    lies at ``start`` or later but before ``stop``; the place ``size`` stands for a letter more at the end.
    """
    tail = F.greatest(F.col("z.size") - F.col("z.stop"), F.lit(0))
    letters = F.length("word") - F.col("z.start") - tail
    return words.select("word", "n", F.explode(zones).alias("z")).select(
        "word", "n", "z",
        F.concat_ws("/", "z.size", "z.start", F.substring("word", F.lit(1), F.col("z.start")),
                    F.substring("word", F.length("word") - tail + 1, tail)).alias("g"),
        F.substring("word", F.col("z.start") + 1, letters).alias("core"),
        (F.least("z.stop", "z.size") - F.col("z.start")).alias("size"), (F.col("z.stop") > F.col("z.size")).alias("open_end"))


def _zone(size: Column, start: Column, stop: Column) -> Column:
    return F.struct(size.cast("int").alias("size"), start.cast("int").alias("start"), stop.cast("int").alias("stop"))


def near_words(words: DataFrame, least_length: int, group_words: int = GROUP_WORDS) -> DataFrame:
    """For groups of ``word`` and ``n``: how many near words each word has there, and the most frequent one.  Each pair meets once."""
    length = F.length("word")
    halves = [_zone(size, *ends) for size in (length, length - 1)
              for ends in ((F.lit(0), F.floor(size / 2)), (F.floor(size / 2), size + 1))]
    grouped = _in_zones(words, F.filter(F.array(*halves), lambda z: z.size >= least_length))
    large = cut_lineage(grouped.groupBy("g").agg(F.count("*").alias("held")).where(F.col("held") > group_words).select("g"))
    if not large.isEmpty():
        spread = grouped.join(large, "g", "left_semi").groupBy("word", "n").agg(F.flatten(F.collect_list(F.transform(
            F.sequence(F.col("z.start"), F.col("z.stop") - 1), lambda at: _zone(F.col("z.size"), at, at + 1)))).alias("zones"))
        grouped = grouped.join(large, "g", "left_anti").unionByName(_in_zones(spread, F.col("zones")))
    return (grouped.drop("z").repartition("g").sortWithinPartitions("g", F.desc("n"), "word")
            .mapInArrow(_compare_groups, "word string, n long, near long, form_n long, form string"))


def _roots(forms: DataFrame) -> DataFrame:
    """For each ``word`` with a ``form``, the last word that forms lead to.  Every round doubles the links that are followed."""
    found = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = cut_lineage(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if longer.where("next is not null").isEmpty():
            return longer.drop("next")
        found = longer.drop("next")


def group_spellings(docs: DataFrame, text: str = "text", least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Trace each word of all texts to the spelling that it is probably a variant of.

    Words are maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased, of at least
    ``least_length`` letters, that occur ``least_count`` times or more.  Two are near if they differ by one letter more, less or
    replaced.  One row per word: ``word``; ``form``, its most frequent near word (of several the first by code points), if that
    is at least ``ratio`` times as frequent, else NULL; ``root``, the word that forms lead to in the end, or the word itself;
    ``n``, its occurrences; ``n_near``, its near words; ``form_n``, the occurrences of its form.

    NULL and empty texts have no words, and repeated rows count as often as they occur.
    """
    words = cut_lineage(count_words(docs, text, least_length).where(F.col("n") >= least_count))
    alone = words.select("word", "n", F.lit(0).cast("long").alias("near"), F.lit(None).cast("long").alias("form_n"), F.lit(None).cast("string").alias("form"))
    best = F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("word")))
    joined = alone.unionByName(near_words(words, least_length)).groupBy("word", "n").agg(F.sum("near").alias("n_near"), F.min(best).alias("best"))
    frequent = -F.col("best.n") >= ratio * F.col("n")
    formed = cut_lineage(joined.select("word", "n", "n_near", F.when(frequent, F.col("best.word")).alias("form"), F.when(frequent, -F.col("best.n")).alias("form_n")))
    return formed.join(_roots(formed.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
