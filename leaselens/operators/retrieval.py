"""Batch retrieval: Okapi BM25, exact cosine top-k, rank fusion and reranking.

Keyword search scores blocks of documents inside tasks and shuffles only the best of each task.
Exact cosine search compares vectors block against block: vectors are hashed
into blocks, every (query block, candidate block) pair is one group whose
similarities NumPy computes for a few queries at a time, and each group emits only its
top k per query, so no task ever holds all pairs and no pair is materialised as a row.
"""

from __future__ import annotations

import functools
import math
from typing import Callable, Iterator, Optional

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaselens.operators.keyword_search import DECIMALS, QueryBlock, best_documents
from leaselens.session import cut_lineage

# Runs of letters or digits, with every Han ideograph its own token.
TOKEN_PATTERN = r"[\p{L}\p{Nd}&&[^\p{IsHan}]]+|\p{IsHan}"


def tokens(text: Column) -> Column:
    return F.coalesce(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def top_k(df: DataFrame, part: str, score: str, tie: str, k: int, rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k per ``part`` by ``score`` descending, ties by smaller ``tie``."""
    w = Window.partitionBy(part).orderBy(F.col(score).desc(), F.col(tie).asc())
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


# ------------------------------------------------------------------ BM25

def _query_block(terms: DataFrame) -> QueryBlock:
    """The queries of one block in the driver, from ``query_id``, ``term``, ``qtf`` and ``idf``."""
    rows = terms.toPandas()
    ids, terms_found = np.unique(rows["query_id"]), sorted(set(rows["term"]))
    column = {t: i for i, t in enumerate(terms_found)}
    columns = rows["term"].map(column).to_numpy(dtype=np.int64)
    counts, idf = np.zeros((len(ids), len(terms_found)), np.int32), np.zeros(len(terms_found))
    counts[np.searchsorted(ids, rows["query_id"]), columns] = rows["qtf"]
    idf[columns] = rows["idf"]
    return QueryBlock(ids.astype(np.int64), terms_found, counts, idf)


def bm25_topk(corpus: DataFrame, queries: DataFrame, k: int = 20, k1: float = 1.5, b: float = 0.75, epsilon: float = 0.25,
              query_id: str = "item_id", query_text: str = "text", query_rows: int = 256, partitions: int | None = None) -> DataFrame:
    """Top-``k`` documents per query by Okapi BM25 among documents sharing a token with it.

    Documents are tokenised once.  Document frequencies count each document's distinct terms, combined map-side.  A negative
    idf is replaced by ``epsilon`` times the mean idf of all corpus terms.  The documents are then searched in blocks
    (``keyword_search``) for ``query_rows`` queries at a time.  Scores are ranked after rounding to 9 decimals, ties by
    smaller doc_id.  ``partitions`` spreads a corpus that is stored in few large pieces over more tasks first.
    """
    spread = corpus.select("doc_id", "text")
    spread = spread.repartition(partitions) if partitions else spread
    docs = cut_lineage(spread.select("doc_id", tokens(F.col("text")).alias("tokens")))
    stats = docs.agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("tokens")).alias("total")).first()
    n_docs, total = stats["n"], stats["total"] or 0
    raw_idf = F.log((F.lit(float(n_docs)) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    doc_freq = cut_lineage(docs.select(F.explode(F.array_distinct("tokens")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")))
    mean_idf = doc_freq.agg(F.avg(raw_idf)).first()[0] or 0.0
    idf = doc_freq.select("term", F.when(raw_idf < 0, F.lit(epsilon * mean_idf)).otherwise(raw_idf).alias("idf"))
    blocks = max(1, math.ceil(queries.count() / query_rows))
    terms = cut_lineage(queries.select(F.col(query_id).alias("query_id"), F.explode(tokens(F.col(query_text))).alias("term"))
                        .groupBy("query_id", "term").agg(F.count(F.lit(1)).alias("qtf")).join(idf, "term"))
    of_block = lambda n: terms.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == n)
    found = [best_documents(docs, _query_block(of_block(n)), total / n_docs if total else 1.0, k, k1, b) for n in range(blocks)]
    ranked = functools.reduce(DataFrame.union, found).withColumn("_key", F.round("score", DECIMALS))
    return top_k(ranked, "query_id", "_key", "doc_id", k).select("query_id", F.col("rank").cast("int"), "doc_id", "score")


# ------------------------------------------------------------------ exact cosine top-k

def _block_count(n: int, block_rows: int, busy: int) -> int:
    """Blocks of at most about ``block_rows`` rows; ``busy`` blocks if that leaves each of them a thousand rows."""
    return max(1, math.ceil(n / block_rows), min(busy, n // 1000))


def _norm(col: Column) -> Column:
    return F.sqrt(F.aggregate(col, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def _vectors(table: pa.Table, vector: str, norm: str) -> tuple[np.ndarray, np.ndarray]:
    """The vectors as they are stored, one per row, and their norms as a column."""
    norms = table[norm].to_numpy()[:, None]
    return table[vector].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(norms), -1), norms


def _unit_vectors(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in single precision."""
    return np.divide(vectors, norms, out=np.empty(vectors.shape, np.float32), casting="same_kind")


def _kth_best_at_least(sims: np.ndarray, k: int) -> np.ndarray:
    """A lower bound of each row's ``k``-th greatest value: the ``k``-th greatest of the maxima of equal runs of the row."""
    size = max(1, sims.shape[1] // (8 * k))
    runs = sims.shape[1] // size
    maxima = sims[:, :runs * size].reshape(len(sims), size, runs).max(axis=1)
    return np.partition(maxima, -k, axis=1)[:, -k]


def _merged(cosines: np.ndarray, ids: np.ndarray, rows: np.ndarray, more_cosines: np.ndarray, more_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best of each row of ``cosines`` and ``ids`` together with further candidates, of which ``rows`` names the row."""
    n, k = cosines.shape
    rows = np.concatenate([np.repeat(np.arange(n), k), rows])
    cosines, ids = np.concatenate([cosines.ravel(), more_cosines]), np.concatenate([ids.ravel(), more_ids])
    order = np.lexsort((ids, -np.round(cosines, DECIMALS), rows))
    rank = np.arange(len(order)) - np.searchsorted(rows[order], np.arange(n))[rows[order]]
    best = order[rank < k]
    return cosines[best].reshape(n, k), ids[best].reshape(n, k)


def _block_topk(k: int, exclude_self: bool, out: pa.Schema, step: int = 128, width: int = 4096, pairs: int = 2048):
    """Best ``k`` candidates in one block for each query of another, from ``step`` queries and ``width`` candidates at a time.

    Most pairs are far from the best, which single precision shows at half the cost.  Only pairs that may be among
    the best within its error are computed in double precision, ``pairs`` at a time, so the result is exact.
    """
    def run(q: pa.Table, c: pa.Table) -> pa.Table:
        # Vectors with a NaN or an infinite number have no cosine.
        q, c = q.filter(pc.is_finite(q["norm"])), c.filter(pc.is_finite(c["c_norm"]))
        if not q.num_rows or not c.num_rows:
            return out.empty_table()
        query_ids = q["id"].to_numpy()
        best, picks = np.full((len(query_ids), k), -np.inf), np.zeros((len(query_ids), k), np.int64)
        for start in range(0, c.num_rows, width):
            block = c.slice(start, width)
            ids = block["c_id"].to_numpy()
            vectors, norms = _vectors(block, "c_vec", "c_norm")
            candidates = _unit_vectors(vectors, norms).T
            error = (len(candidates) + 8) * np.finfo(np.float32).eps
            own = np.isin(query_ids, ids) if exclude_self else np.zeros(len(query_ids), bool)
            for at in range(0, len(query_ids), step):
                some = slice(at, at + step)
                part, part_norms = _vectors(q.slice(at, step), "vec", "norm")
                sims = _unit_vectors(part, part_norms) @ candidates
                for i in np.flatnonzero(own[some]):
                    sims[i, ids == query_ids[at + i]] = -np.inf
                least = best[some, -1]
                if not start and k < len(ids):
                    least = _kth_best_at_least(sims, k) - error
                # Whatever may still be equal to the k-th best after rounding stays until the ids decide.  No cosine is below -2.
                bound = np.maximum(least - error - 2 * 10.0 ** -DECIMALS, -2).astype(np.float32)
                found = np.flatnonzero(sims >= np.nextafter(bound, np.float32(-3))[:, None])
                # Many copies of one vector are all as near as each other.
                for first in range(0, len(found), pairs):
                    rows, near = np.divmod(found[first:first + pairs], len(ids))
                    cosines = np.einsum("ij,ij->i", part[rows], vectors[near], dtype=np.float64) / (part_norms[rows] * norms[near])[:, 0]
                    hit = slice(at + rows[0], at + rows[-1] + 1)
                    best[hit], picks[hit] = _merged(best[hit], picks[hit], rows - rows[0], cosines, ids[near])
        rows, places = np.nonzero(best > -np.inf)
        cosines = best[rows, places]
        return pa.Table.from_arrays([pa.array(query_ids[rows]), pa.array(picks[rows, places]), pa.array(cosines), pa.array(np.round(cosines, DECIMALS))], schema=out)
    return run


def cosine_topk(queries: DataFrame, candidates: DataFrame, k: int = 20, exclude_self: bool = False,
                block_rows: int = 32_768) -> DataFrame:
    """Exact top-``k`` candidates per query by cosine similarity.

    Both inputs have ``id`` and ``vec`` (array<float>).  NULL, zero-norm and
    different-length pairs are skipped; ranking uses the cosine rounded to 9
    decimals, ties by smaller candidate id.

    Every vector is sent once to each block of the other side.  So the blocks are as large as a task can
    hold, and only as many as keep all cores busy while the inputs are small.
    """
    def prep(df: DataFrame) -> DataFrame:
        return (df.filter(F.col("vec").isNotNull())
                .select(F.col("id").cast("long").alias("id"), "vec", F.size("vec").alias("dim"), _norm(F.col("vec")).alias("norm"))
                .filter(F.col("norm") > 0))

    q, c = prep(queries), prep(candidates)
    busy = math.ceil(math.sqrt(2 * queries.sparkSession.sparkContext.defaultParallelism))
    # All rows are counted, fit or not, so that no vector has to be computed for it.
    qb = _block_count(queries.count(), block_rows, busy)
    # Few queries are cheap to send to more blocks of candidates, which then take less memory.
    cb = _block_count(candidates.count(), block_rows if qb > 1 else min(block_rows, 8192), busy)
    # Both sides need block numbers of one type: Spark deals an equal int and long to different tasks.
    own_block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    qx = (q.withColumn("qb", own_block(qb))
          .withColumn("cb", F.explode(F.sequence(F.lit(0), F.lit(cb - 1)))))
    # The candidate side gets its own column names, so that a self-search
    # (queries and candidates from one DataFrame) still cogroups two inputs.
    cx = (c.select(F.col("id").alias("c_id"), F.col("vec").alias("c_vec"), "dim", F.col("norm").alias("c_norm"),
                   own_block(cb).alias("cb"))
          .withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(qb - 1)))))
    out = pa.schema([("query_id", pa.int64()), ("cand_id", pa.int64()), ("cosine", pa.float64()), ("key", pa.float64())])
    pairs = (qx.groupBy("dim", "qb", "cb").cogroup(cx.groupBy("dim", "qb", "cb"))
             .applyInArrow(_block_topk(k, exclude_self, out), "query_id long, cand_id long, cosine double, key double"))
    ranked = top_k(pairs, "query_id", "key", "cand_id", k)
    return ranked.select("query_id", F.col("rank").cast("int"), "cand_id", "cosine")


# ------------------------------------------------------------------ encoders

def hashing_encoder(dim: int = 256) -> Callable[[pd.Series], pd.Series]:
    """Offline default text encoder: L2-normalised hashed token counts."""
    import re
    import zlib

    pattern = re.compile(r"[^\W_]+", re.UNICODE)

    def encode(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            vec = np.zeros(dim, dtype=np.float32)
            if isinstance(text, str):
                for tok in pattern.findall(text):
                    vec[zlib.crc32(tok.encode("utf-8")) % dim] += 1.0
                norm = float(np.linalg.norm(vec))
                if norm > 0:
                    vec /= norm
            out.append(vec)
        return pd.Series(out)
    return encode


def embed(df: DataFrame, text_col: str, encoder: Optional[Callable[[pd.Series], pd.Series]] = None,
          out: str = "vec", rows: int = 256) -> DataFrame:
    """Encode ``text_col`` once per row with a caller-supplied encoder, which gets at most ``rows`` texts at a time.

    Texts stay in Arrow until their turn, so a task's memory does not grow with the batches that Spark sends it.
    A filter on the vectors does not encode the texts again: Spark copies only deterministic functions into filters.
    """
    encode = encoder or hashing_encoder()

    @F.arrow_udf(T.ArrayType(T.FloatType()))
    def _encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = (encode(texts.slice(at, rows).to_pandas()) for at in range(0, len(texts), rows))
            yield pa.chunked_array((pa.Array.from_pandas(v, type=pa.list_(pa.float32())) for v in parts), pa.list_(pa.float32())).combine_chunks()

    return df.withColumn(out, _encode.asNondeterministic()(F.col(text_col)))


# ------------------------------------------------------------------ fusion and reranking

def merge_candidates(keyword: DataFrame, vector: DataFrame) -> DataFrame:
    """Full outer merge of two ranked lists per (query_id, doc_id); missing scores are 0."""
    kw = keyword.select("query_id", "doc_id", F.col("rank").alias("bm25_rank"), F.col("score").alias("bm25_score"))
    vc = vector.select("query_id", "doc_id", F.col("rank").alias("vector_rank"),
                       F.col("score").alias("vector_score"))
    merged = kw.join(vc, ["query_id", "doc_id"], "full_outer")
    return merged.fillna(0.0, subset=["bm25_score", "vector_score"])


def rrf(merged: DataFrame, k: int = 60) -> DataFrame:
    """Reciprocal-rank fusion: sum of 1/(k + rank) over the lists a document appears in."""
    def part(rank_col: str) -> Column:
        return F.coalesce(F.lit(1.0) / (F.lit(float(k)) + F.col(rank_col)), F.lit(0.0))

    fused = merged.withColumn("rrf_score", part("bm25_rank") + part("vector_rank"))
    best_first = Window.partitionBy("query_id").orderBy(F.round("rrf_score", 9).desc(), F.col("doc_id").asc())
    return fused.withColumn("rrf_rank", F.row_number().over(best_first))


def token_overlap(query_text: Column, doc_text: Column) -> Column:
    """Offline default cross-encoder: share of distinct query tokens present in the document."""
    qt = F.array_distinct(tokens(query_text))
    dt_ = F.array_distinct(tokens(doc_text))
    return F.try_divide(F.size(F.array_intersect(qt, dt_)).cast("double"), F.size(qt).cast("double"))


def rerank(fused: DataFrame, queries: DataFrame, corpus: DataFrame, candidates: int = 10, keep: int = 3,
           scorer: Optional[Callable[[Column, Column], Column]] = None) -> DataFrame:
    """Rescore the top ``candidates`` fused documents per query and keep the best ``keep``."""
    score = scorer or token_overlap
    top = fused.filter(F.col("rrf_rank") <= candidates)
    q = queries.select(F.col("item_id").alias("query_id"), F.col("text").alias("query_text"))
    d = corpus.select("doc_id", F.col("text").alias("doc_text"))
    scored = (top.join(q, "query_id").join(d, "doc_id")
              .withColumn("rerank_score", score(F.col("query_text"), F.col("doc_text")))
              .withColumn("_key", F.round(F.coalesce("rerank_score", F.lit(0.0)), 9)))
    w = Window.partitionBy("query_id").orderBy(F.col("_key").desc(), F.col("rrf_rank").asc(), F.col("doc_id").asc())
    return (scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= keep)
            .select("query_id", F.col("rank").cast("int"), "doc_id", "rerank_score", "rrf_score", "rrf_rank"))
