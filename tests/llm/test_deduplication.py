"""Deduplication operators against brute force, on made-up texts with copies, shared passages and odd rows."""

import hashlib
import random
import re

import numpy as np
import pytest

from leaselens.llm.anchors import anchor_runs
from leaselens.llm.components import connected_components
from leaselens.llm.near_duplicates import near_duplicates
from leaselens.llm.substring_dedup import remove_earlier_passages
from leaselens.llm.suffix_dedup import BYTE_SYMBOLS, repeated_windows, remove_repeated_strings

SCHEMA = "doc_id long, text string, kept string, low int"


def made_up_texts() -> list[tuple]:
    """Random texts, edited copies, a passage in many texts, periodic texts, and NULL, blank and repeated rows."""
    rng = random.Random(5)
    words = [a + b for a in ("ka", "lo", "mé", "Ru") for b in ("", "n", "st", "ö")]
    say = lambda n: " ".join(rng.choice(words) + rng.choice(["", "", ".", "\n"]) for _ in range(n))
    passage, base = say(40), say(120)
    texts = [None, "", "  \n", "ab", "xy " * 90, "a" * 300, base, base, None]
    texts += [say(rng.randint(1, 150)) for _ in range(25)]
    texts += [say(rng.randint(0, 30)) + " " + passage + " " + say(rng.randint(0, 30)) for _ in range(20)]
    for _ in range(30):
        edited = base.split(" ")
        for _ in range(rng.randint(1, 3)):
            edited[rng.randrange(len(edited))] = rng.choice(words) + "q"
        texts.append(" ".join(edited))
    rows = [(i, t, "old", 1) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return [*rows, rows[3], (None, base, "old", 1)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.mark.parametrize(("window", "crowded"), [(20, 4096), (61, 4096), (61, 2)])
def test_repeated_strings(spark, rows, window, crowded):
    data = [(r[1] or "").encode() for r in rows]
    seen: dict = {}
    for text in data:
        for i in range(len(text) - window + 1):
            seen[text[i:i + window]] = seen.get(text[i:i + window], 0) + 1
    expected = []
    for row, text in zip(rows, data, strict=True):
        gone = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if seen[text[i:i + window]] > 1:
                gone[i:i + window] = b"\1" * window
        kept = bytes(c for c, g in zip(text, gone, strict=True) if not g)
        expected.append((row[0], len(text), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest(), 1))
    found = remove_repeated_strings(spark.createDataFrame(rows, SCHEMA).repartition(3), window, crowded=crowded)
    found = found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "low").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_windows_shared_by_three_contents():
    assert repeated_windows([b"..abcdefghijkl", b"abcdefghijkl!!", b"zabcdefghijklz", b"0123456789"], 10) == [(2, 4), (0, 2), (1, 3), None]


@pytest.mark.parametrize(("least", "crowded"), [(3, 4096), (13, 4096), (13, 2)])
def test_earlier_passages(spark, rows, least, crowded):
    order = lambda key: (key is None, key or 0)
    words = [(r[0], (r[1] or "").encode().split()) for r in rows]
    first: dict = {}
    for key, own in sorted(words, key=lambda w: order(w[0])):
        for i in range(len(own) - least + 1):
            first.setdefault(tuple(own[i:i + least]), key)
    expected = []
    for key, own in words:
        gone = [False] * len(own)
        for i in range(len(own) - least + 1):
            if order(first[tuple(own[i:i + least])]) < order(key):
                gone[i:i + least] = [True] * least
        kept = b" ".join(w for w, g in zip(own, gone, strict=True) if not g)
        expected.append((key, len(own), sum(gone), hashlib.sha256(kept).hexdigest()))
    found = remove_earlier_passages(spark.createDataFrame(rows, "doc_id long, text string, kept string, other int"), least, crowded=crowded)
    assert sorted(map(repr, map(tuple, found.select("doc_id", "n_words", "n_removed", "kept_sha256").collect()))) == sorted(map(repr, expected))


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates(spark, rows, percent):
    """Copies with different edits are similar to the common original more than to each other, so hubs matter."""
    sets = {r[0]: shingles(r[1]) for r in rows if r[0] is not None}
    component = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {k: low if c == high else c for k, c in component.items()}
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), percent).where("doc_id is not null").collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {
        (k, len(sets[k]), c, k == c) for k, c in component.items()}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(200, 100), (100, 100)], "a long, b long")
    assert {(r.node, r.root) for r in connected_components(links).collect()} == {(i, 0) for i in range(61)} | {(100, 100), (200, 100)}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    for operator in (remove_repeated_strings, remove_earlier_passages, near_duplicates):
        assert operator(empty).collect() == []


def test_periodic_text_is_one_run():
    """A long stretch that repeats every few bytes has a handful of runs, and they hold every window once."""
    window = 200
    for unit in (b"a", b"ab ", b"0123456789" * 9):
        data = np.frombuffer(b"start of a text " + unit * (300_000 // len(unit)) + b" and its end", np.uint8)
        owner, start, n, _, _, times = anchor_runs(BYTE_SYMBOLS[data], np.array([len(data)]), window)
        assert len(start) < 40
        assert (start[1:] == start[:-1] + n[:-1] * times[:-1]).all() and start[0] == 0 and start[-1] + n[-1] * times[-1] == len(data) - window + 1
        for s, size, again in zip(start, n, times, strict=True):
            whole = data[s:s + size * again - 1 + window]
            assert again == 1 or (whole[size:] == whole[:-size]).all()


def test_periodic_texts_against_brute_force(spark):
    """Stretches with a period, broken here and there, alone and shared with other texts."""
    rng = random.Random(11)
    units = ["a ", "b c ", "d e f g ", "a a b "]
    texts = ["".join(rng.choice(units) * rng.randint(1, 30) + rng.choice(["", "x ", "y z "]) for _ in range(rng.randint(1, 4))) for _ in range(40)]
    rows = [(i, t, "old", 1) for i, t in enumerate(texts + ["q " * 200, "solo " * 50, "q " * 90])]
    test_repeated_strings(spark, rows, 20, 1)
    test_repeated_strings(spark, rows, 61, 4096)
    test_earlier_passages(spark, rows, 3, 1)
    test_earlier_passages(spark, rows, 13, 4096)
