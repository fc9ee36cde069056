"""Okapi BM25 search of many queries over many documents, in blocks with an upper bound on their scores.

Every task reads its documents in blocks.  The best weight that each term reaches anywhere in a block bounds what the block
can add to a query.  Only queries for which that could still change the best ``k`` found by the task are scored, with one
matrix product for the whole block.  A task passes on its best ``k`` documents of each query and nothing else, so the
shuffle does not grow with the pairs of queries and documents that share a word.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCK_DOCS = 1024
# Pairs of a query term and a document in one block, so that more or longer queries do not take more memory.
BLOCK_CELLS = 1 << 19
DECIMALS = 9
_SCHEMA = "query_id long, doc_id long, score double"


@dataclass
class QueryBlock:
    """Queries by row and their terms by column, with how often each has each term, and the terms' idf."""

    ids: np.ndarray
    terms: list[str]
    counts: np.ndarray
    idf: np.ndarray


class BestDocuments:
    """The ``k`` best documents of each query so far: by score, rounded, then by smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.found = [(np.zeros(0), np.zeros(0, np.int64)) for _ in range(queries)]
        self.least = np.full(queries, -np.inf)

    def add(self, query: int, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.concatenate([self.found[query][0], scores]), np.concatenate([self.found[query][1], docs])
        best = np.lexsort((docs, -np.round(scores, DECIMALS)))[:self.k]
        self.found[query] = scores[best], docs[best]
        if len(best) == self.k:
            self.least[query] = np.round(scores[best[-1]], DECIMALS)


def score_block(queries: QueryBlock, best: BestDocuments, docs: np.ndarray, lengths: np.ndarray, owner: np.ndarray, term: np.ndarray,
                mean_length: float, k1: float, b: float) -> int:
    """Score a block given as one entry (``owner``, ``term``) per occurrence of a query term.  Returns how many queries needed it."""
    present, column = np.unique(term, return_inverse=True)
    tf = np.bincount(column * len(docs) + owner, minlength=len(present) * len(docs)).reshape(len(present), len(docs)).astype(float)
    weight = tf * (k1 + 1) / (tf + k1 * (1 - b + b * lengths / mean_length))
    counts = queries.counts[:, present]
    shared_terms = counts * queries.idf[present]
    bound = np.maximum(shared_terms, 0) @ weight.max(axis=1, initial=0)
    needed = np.flatnonzero(counts.any(axis=1) & (bound + 10.0 ** -DECIMALS >= best.least))
    scores = shared_terms[needed] @ weight
    # A document counts if it shares a term, even one whose idf is not positive.
    shares = scores > 0 if (queries.idf[present] > 0).all() else (counts[needed] @ (tf > 0)) > 0
    for query, row, shared in zip(needed, scores, shares, strict=True):
        good = np.flatnonzero(shared & (np.round(row, DECIMALS) >= best.least[query]))
        if len(good):
            best.add(query, row[good], docs[good])
    return len(needed)


def block_rows(terms: int) -> int:
    """Documents in one block for queries with so many different terms."""
    return max(1, min(BLOCK_DOCS, BLOCK_CELLS // max(terms, 1)))


def best_documents(docs: DataFrame, queries: QueryBlock, mean_length: float, k: int, k1: float, b: float) -> DataFrame:
    """The best ``k`` documents of each query that each task has found, from ``doc_id`` and the list ``tokens``."""
    rows = block_rows(len(queries.terms))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(len(queries.ids), k)
        terms = pa.array(queries.terms, pa.string())
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                block = batch.slice(at, rows)
                tokens = block.column("tokens")
                lengths = pc.list_value_length(tokens).to_numpy()
                found = pc.index_in(tokens.flatten(), terms)
                known = found.is_valid().to_numpy(zero_copy_only=False)
                owner = np.repeat(np.arange(len(lengths)), lengths)[known]
                if len(owner):
                    score_block(queries, best, block.column("doc_id").to_numpy(), lengths, owner, found.drop_null().to_numpy(), mean_length, k1, b)
        sizes = [len(scores) for scores, _ in best.found]
        scores, ids = (np.concatenate(c) if c else np.zeros(0) for c in (list(x) for x in zip(*best.found, strict=True)))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(queries.ids, sizes), pa.int64()), pa.array(ids, pa.int64()), pa.array(scores, pa.float64())],
                                         names=["query_id", "doc_id", "score"])

    return docs.select("doc_id", "tokens").mapInArrow(run, _SCHEMA)
