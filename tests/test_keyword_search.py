"""Keyword search in blocks against scores of all pairs, on texts made up here."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from leaselens.operators import keyword_search as ks
from leaselens.operators.retrieval import bm25_topk


def _all_pairs(docs: dict[int, list[str]], queries: dict[int, list[str]], k: int) -> dict:
    n, mean = len(docs), sum(map(len, docs.values())) / len(docs)
    held = Counter(t for d in docs.values() for t in set(d))
    idf = {t: math.log((n - c + 0.5) / (c + 0.5)) for t, c in held.items()}
    floor = 0.25 * sum(idf.values()) / len(idf)
    out = {}
    for q, terms in queries.items():
        scored = []
        for d, words in docs.items():
            tf = Counter(words)
            if shared := [t for t in terms if t in tf]:
                score = sum((floor if idf[t] < 0 else idf[t]) * tf[t] * 2.5 / (tf[t] + 1.5 * (0.25 + 0.75 * len(words) / mean)) for t in shared)
                scored.append((-round(score, 9), d))
        for rank, (score, d) in enumerate(sorted(scored)[:k], 1):
            out[q, rank] = (d, -score)
    return out


@pytest.mark.parametrize("query_rows", [256, 7])
def test_best_documents_of_all_pairs(spark, monkeypatch, query_rows):
    monkeypatch.setattr(ks, "BLOCK_DOCS", 16)
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)]
    draw = lambda n: [vocabulary[min(int(rng.expovariate(0.08)), 59)] for _ in range(n)]
    docs = {i: draw(rng.randint(0, 30)) for i in range(400)}
    docs |= {i + 400: docs[i] for i in range(20)}
    queries = {i: draw(rng.randint(1, 6)) for i in range(20)} | {20: ["unknown"], 21: []}
    found = bm25_topk(spark.createDataFrame([(i, " ".join(d)) for i, d in docs.items()] + [(999, None)], "doc_id long, text string"),
                      spark.createDataFrame([(i, " ".join(q)) for i, q in queries.items()], "item_id long, text string"), 5, query_rows=query_rows, partitions=3).collect()
    expected = _all_pairs(docs | {999: []}, queries, 5)
    assert {(r.query_id, r["rank"]): r.doc_id for r in found} == {key: d for key, (d, _) in expected.items()}
    assert all(r.score == pytest.approx(expected[r.query_id, r["rank"]][1]) for r in found)


def test_weak_blocks_are_skipped():
    queries = ks.QueryBlock(np.array([1, 2]), ["a", "b"], np.array([[1, 0], [0, 1]], np.int32), np.array([2.0, 1.0]))
    best = ks.BestDocuments(2, 1)
    entries = lambda *terms: (np.arange(len(terms)), np.array(terms))
    assert ks.score_block(queries, best, np.array([1, 2]), np.array([1, 1]), *entries(0, 1), 1.0, 1.5, 0.75) == 2
    # Longer documents cannot score higher with one occurrence, so neither query needs this block.
    assert ks.score_block(queries, best, np.array([3, 4]), np.array([9, 9]), *entries(0, 1), 1.0, 1.5, 0.75) == 0
    assert [ids.tolist() for _, ids in best.found] == [[1], [2]]


def test_blocks_shrink_with_the_terms_of_the_queries(spark, monkeypatch):
    """One task never weighs more than ``BLOCK_CELLS`` pairs of a term and a document at once."""
    monkeypatch.setattr(ks, "BLOCK_CELLS", 400)
    largest, score_block = spark.sparkContext.accumulator(0), ks.score_block

    def scored(queries, best, docs, *rest):
        if len(queries.terms) * len(docs) > 400:
            largest.add(1)
        return score_block(queries, best, docs, *rest)

    queries = ks.QueryBlock(np.array([1]), [f"w{i}" for i in range(40)], np.ones((1, 40), np.int32), np.ones(40))
    docs = spark.range(0, 200, 1, 1).selectExpr("id as doc_id", "array(concat('w', id % 40)) as tokens")
    monkeypatch.setattr(ks, "score_block", scored)
    found = ks.best_documents(docs, queries, 1.0, 3, 1.5, 0.75).collect()
    assert sorted(r.doc_id for r in found) == [0, 1, 2]
    assert largest.value == 0
