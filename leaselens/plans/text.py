"""Text and session reports: batch hybrid search, entities and sessions."""

from __future__ import annotations

from typing import Callable, Optional

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.operators import entities as en
from leaselens.operators import retrieval as rt
from leaselens.operators import sessions as ss
from leaselens.session import compute_in_small_batches
from leaselens.sources.tables import Tables


def _keyword_recall(spark: SparkSession, root: str, k: int) -> DataFrame:
    t = Tables(spark, root)
    return rt.bm25_topk(t.documents, t.benchmark, k)


def bm25_topk(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Top documents per benchmark query by Okapi BM25."""
    return compute_in_small_batches(_keyword_recall(spark, root, k))


def cosine_topk(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """For every stored vector, its most cosine-similar other vectors."""
    vecs = Tables(spark, root).embeddings.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vec"))
    out = rt.cosine_topk(vecs, vecs, k, exclude_self=True)
    return out.select("query_id", "rank", F.col("cand_id").alias("vec_id"), "cosine")


def embed_corpus(spark: SparkSession, root: str,
                 encoder: Optional[Callable[[pd.Series], pd.Series]] = None) -> DataFrame:
    """Every document encoded once into a dense vector."""
    docs = Tables(spark, root).documents.select("doc_id", "text")
    return rt.embed(docs, "text", encoder).select("doc_id", F.col("vec").alias("embedding"))


def _vector_recall(spark: SparkSession, root: str, k: int, encoder=None) -> DataFrame:
    t = Tables(spark, root)
    docs = rt.embed(t.documents.select("doc_id", "text"), "text", encoder).select(
        F.col("doc_id").alias("id"), "vec")
    queries = rt.embed(t.benchmark.select("item_id", "text"), "text", encoder).select(
        F.col("item_id").alias("id"), "vec")
    out = rt.cosine_topk(queries, docs, k)
    return out.select("query_id", "rank", F.col("cand_id").alias("doc_id"), F.col("cosine").alias("score"))


def hybrid_candidates(spark: SparkSession, root: str, k: int = 20, encoder=None) -> DataFrame:
    """Keyword and vector candidates per query merged by document."""
    keyword = _keyword_recall(spark, root, k)
    vector = _vector_recall(spark, root, k, encoder)
    return compute_in_small_batches(rt.merge_candidates(keyword, vector))


def rrf_fusion(spark: SparkSession, root: str, k: int = 20, rrf_k: int = 60, encoder=None) -> DataFrame:
    """Reciprocal-rank fusion of the keyword and vector rankings per query."""
    return rt.rrf(hybrid_candidates(spark, root, k, encoder), rrf_k)


def rerank_topk(spark: SparkSession, root: str, candidates: int = 10, keep: int = 3,
                scorer: Optional[Callable[[Column, Column], Column]] = None) -> DataFrame:
    """Rescore the top fused candidates and keep the best three per query."""
    t = Tables(spark, root)
    fused = rrf_fusion(spark, root)
    return rt.rerank(fused, t.benchmark, t.documents, candidates, keep, scorer)


def hybrid_search(spark: SparkSession, root: str) -> DataFrame:
    """End-to-end hybrid search: recall, fusion and reranking; top three documents per query."""
    out = rerank_topk(spark, root)
    docs = Tables(spark, root).documents.select("doc_id", "source", "lang")
    return out.join(docs, "doc_id", "left").select("query_id", "rank", "doc_id", "rerank_score", "rrf_score",
                                                   "source", "lang")


def extract_entities(spark: SparkSession, root: str) -> DataFrame:
    """E-mails, phone numbers and dates in each document."""
    return en.extract_entities(Tables(spark, root).documents)


def entity_summary(spark: SparkSession, root: str) -> DataFrame:
    """One readable summary per document of its entity kinds."""
    return en.entity_summary(en.extract_entities(Tables(spark, root).documents))


def sessionize(spark: SparkSession, root: str, gap_seconds: int = 3600) -> DataFrame:
    """Batch sessions per user from the event log."""
    return ss.sessionize(Tables(spark, root).events, gap_seconds)


def session_history(spark: SparkSession, root: str) -> DataFrame:
    """Ordered message history and last speaker per conversation."""
    return ss.session_history(Tables(spark, root).conversations)
