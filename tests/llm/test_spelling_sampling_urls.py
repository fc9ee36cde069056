"""Spelling variants, importance resampling and address filters against plain versions, on rows made up here."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from leaselens.llm.resampling import bucket_gains, feature_checksums, kth_smallest, resample, with_ranks
from leaselens.llm.spelling import count_words, group_spellings, near_words
from leaselens.llm.url_filter import Rule, filter_urls


def are_near(a: str, b: str) -> bool:
    """Whether one letter more, less or replaced turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("group_words", [1 << 14, 5])
def test_near_words_match_all_pairs(spark, group_words):
    rng = random.Random(1)
    words = {"".join(rng.choice("aabé") for _ in range(rng.randint(4, 7))) for _ in range(260)}
    counts = {w: rng.randint(1, 30) for w in sorted(words)}
    found = near_words(spark.createDataFrame(list(counts.items()), "word string, n long"), 4, group_words)
    rows = found.groupBy("word").agg(F.sum("near").alias("near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best")).collect()
    expected = {}
    for word in words:
        near = [w for w in words if are_near(word, w)]
        if near:
            expected[word] = (len(near), min((-counts[w], w) for w in near))
    assert {r.word: (r.near, tuple(r.best)) for r in rows} == expected


def test_spellings_lead_to_their_root(spark):
    texts = ["Station " * 400, "stations " * 30, "stationes " * 3, "station\u00e9s stati0n STATION", None, "", "short " * 9, "alone42alones"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    rows = {r.word: tuple(r)[1:] for r in group_spellings(docs, least_count=1).collect()}
    assert rows == {"station": (None, "station", 401, 1, None), "stations": ("station", "station", 30, 3, 401),
                    "stationes": ("stations", "station", 3, 2, 30), "stationés": ("stations", "station", 1, 2, 30)}
    assert count_words(docs, least_length=8).count() == 3
    assert group_spellings(docs.limit(0)).collect() == []


def test_features_of_blocks_are_those_of_the_whole():
    text = ("Two  words, ÉTÉ x1-y2 " * 120_000).encode()
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower().decode())
    expected = Counter(zlib.crc32(f.encode()) for f in words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)])
    blocks = list(feature_checksums(text))
    assert len(blocks) > 1
    assert sum(n for n, _ in blocks) == len(words)
    assert sum((Counter(c.tolist()) for _, c in blocks), Counter()) == expected


def test_selection_and_ranks(spark):
    values = list(range(1, 2001))
    random.Random(5).shuffle(values)
    rows = spark.createDataFrame([((v // 100, v),) for v in values], "place struct<a: int, b: int>").repartition(7)
    for k in (1, 777, 2000):
        assert rows.where(F.col("place") <= kth_smallest(rows, "place", k, pivots=3)).count() == k
    ranked = with_ranks(rows, "place")
    assert ranked.where("rank != place.b").count() == 0


def test_resampling_prefers_target_words(spark):
    rng = random.Random(2)
    say = lambda words: " ".join(rng.choice(words) for _ in range(30))
    sea, city = ["wave", "harbour", "sail", "tide"], ["street", "tram", "market", "bridge"]
    docs = [(i, say(sea if i % 4 == 0 else city), "extra") for i in range(400)] + [(900, None, ""), (901, "", ""), (902, "wave " * 19, ""), (None, say(city), "")]
    docs = spark.createDataFrame([*docs, docs[1], docs[1]], "doc_id long, text string, score string")
    target = spark.createDataFrame([(say(sea),) for _ in range(20)], "text string")
    rows = resample(docs, target, percent=10).collect()
    drawn = sorted((r for r in rows if r.rank), key=lambda r: r.rank)
    assert len(rows) == 406 and [r.rank for r in drawn] == list(range(1, 41))
    assert drawn == sorted(drawn, key=lambda r: (-r.score, r.doc_id))
    assert min(r.score for r in drawn) >= max(r.score for r in rows if r.rank is None and r.doc_id not in (900, 901, 902))
    assert sum(r.doc_id % 4 == 0 for r in drawn) > 30
    assert [(r.n_features, r.weight) for r in rows if r.doc_id in (900, 901)] == [(0, 0)] * 2
    assert resample(docs.limit(0), target).collect() == []


def test_gains():
    assert bucket_gains(np.array([3, 0]), np.array([0, 1])).tolist() == [
        math.floor(1000 * math.log(1 * 5 / (4 * 3))), math.floor(1000 * math.log(2 * 5 / (1 * 3)))]


RULES = [Rule("allow", "com"), Rule("block", "bad.com"), Rule("allow", "ok.bad.com", "/in/"), Rule("block", "net", "/x")]


def test_longest_rule_wins(spark):
    urls = {1: "http://a.com/p?q", 2: "https://WWW.Bad.com/in/", 3: "x://ok.bad.com/in/a#b", 4: "http://notbad.com/", 5: "http://a.net/xy", 6: "http://a.net/y/x",
            7: None, 8: "no scheme", 9: "http://bad.com?q", 10: "http://com/", 11: ""}
    pages = spark.createDataFrame([(i, u, None, "own") for i, u in urls.items()], "page_id long, url string, html string, verdict string")
    assert {r.page_id: tuple(r)[1:] for r in filter_urls(pages, RULES).collect()} == {
        1: ("a.com", "/p", "com/", "allow"), 2: ("www.bad.com", "/in/", "bad.com/", "block"), 3: ("ok.bad.com", "/in/a", "ok.bad.com/in/", "allow"),
        4: ("notbad.com", "/", "com/", "allow"), 5: ("a.net", "/xy", "net/x", "block"), 6: ("a.net", "/y/x", None, "allow"), 7: ("", "", None, "allow"),
        8: ("", "", None, "allow"), 9: ("bad.com", "", None, "allow"), 10: ("com", "/", "com/", "allow"), 11: ("", "", None, "allow")}
    assert filter_urls(pages.limit(0), RULES).collect() == []


def test_verdicts_reach_other_addresses(spark):
    canonical = '<head><LINK href="{}" rel="alternate canonical"></head>'
    pages = [(1, "http://mirror.org/a", canonical.format("http://bad.com/1?a=1&amp;b=2")), (2, "https://second.org/x/y", '<meta http-equiv=refresh content="0; url=../z">'),
             (3, "http://second.org/z#top", canonical.format("//mirror.org/a")), (4, "http://third.org/", canonical.format("http://bad.com/2")),
             (5, "http://third.org", "<link rel=canonical href='http://good.com/'>"), (6, "http://free.org/", '<link rel="stylesheet" href="http://bad.com/1">'),
             (7, "http://good.com/p", canonical.format("http://bad.com/1")), (8, "http://seen.org/", ""), (9, None, canonical.format("http://bad.com/1")), (10, "http://free.org/q", canonical.format("mailto:a@b.c"))]
    pages = spark.createDataFrame([*pages, pages[0]], "page_id long, url string, html string")
    redirects = spark.createDataFrame([("http://seen.org/", "http://bad.com/3"), (None, "http://bad.com/3")], "source string, target string")
    rules = [Rule("block", "bad.com"), Rule("allow", "good.com", "/")]
    verdicts = {r.page_id: r.verdict for r in filter_urls(pages, rules, redirects).collect()}
    # Page 7 joins the allowed address good.com/p with bad.com/1, but not with bad.com/1?a=1&b=2.
    assert verdicts == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "allow", 8: "block", 9: "allow", 10: "allow"}
    plan = filter_urls(pages, rules)._jdf.queryExecution().toString()
    assert not re.search("Python|Arrow|Pandas", plan)
