"""Approximate nearest neighbours by largest inner product, with an inverted multi-index."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from leaselens.llm.rows import bounded_sample


def cluster(points: np.ndarray, centroids: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Centroids of ``points`` by Lloyd's algorithm."""
    rng = np.random.default_rng(seed)
    centres = points[rng.choice(len(points), min(centroids, len(points)), replace=False)].copy()
    for _ in range(rounds):
        near = nearest(points, centres)
        for c in np.unique(near):
            centres[c] = points[near == c].mean(axis=0)
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


@dataclass
class MultiIndex:
    """Centroids of the first and of the second half of a vector; a pair of centroids is a cell."""

    first: np.ndarray
    second: np.ndarray

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        half = self.first.shape[1]
        return nearest(vectors[:, :half], self.first) * len(self.second) + nearest(vectors[:, half:], self.second)

    def visited(self, queries: np.ndarray, sizes: np.ndarray, enough: float) -> np.ndarray:
        """For each query, which cells it visits: the closest ones by the sum of both halves' inner products that hold ``enough`` rows."""
        half = self.first.shape[1]
        near = (queries[:, :half] @ self.first.T)[:, :, None] + (queries[:, half:] @ self.second.T)[:, None, :]
        order = np.argsort(-near.reshape(len(queries), -1), axis=1, kind="stable")
        seen = np.cumsum(sizes[order], axis=1) - sizes[order]
        visits = np.zeros(order.shape, bool)
        np.put_along_axis(visits, order, seen < enough, axis=1)
        return visits

    def search(self, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
               k: int, share: float, step: int = 512) -> list[tuple[int, int, float]]:
        """Query id, vector id and inner product of the best ``k`` entries in the closest cells that hold ``share`` of them.

        ``step`` queries are searched together: each cell is compared at once with all of them that visit it.
        """
        cells = self.cells(vectors)
        order = np.argsort(cells, kind="stable")
        ids, vectors, cells = ids[order], vectors[order], cells[order]
        begins = np.searchsorted(cells, np.arange(len(self.first) * len(self.second) + 1))
        sizes, longest = np.diff(begins), np.sqrt((vectors**2).sum(axis=1).max())
        enough, found = max(share * len(ids), k + 1), []
        for at in range(0, len(queries), step):
            asked, asked_ids = queries[at:at + step], query_ids[at:at + step]
            visits = self.visited(asked, sizes, enough).T
            # One row per entry, so that a cell is one piece of memory.
            scores = np.full((len(ids), len(asked)), -np.inf)
            for cell in np.flatnonzero(sizes):
                who = np.flatnonzero(visits[cell])
                scores[begins[cell]:begins[cell + 1], who] = vectors[begins[cell]:begins[cell + 1]] @ asked[who].T
            for query_id, query, near in zip(asked_ids.tolist(), asked, np.ascontiguousarray(scores.T), strict=True):
                near[ids == query_id] = -np.inf
                # Matrix products differ in the last digits, so what is close to the k-th best is scored again.
                least = np.partition(near, -k)[-k] - 1e-12 * longest * np.sqrt(query @ query) if len(near) > k else -np.inf
                rows = np.flatnonzero((near >= least) & (near > -np.inf))
                # einsum adds up every row in the same way, so equal vectors tie exactly.
                exact = np.einsum("ij,j->i", vectors[rows], query)
                best = np.lexsort((ids[rows], -exact))[:k]
                found += [(query_id, int(ids[rows[i]]), float(exact[i])) for i in best]
        return found


def is_searchable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(rows, -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = 0.55, centroids: int = 64,
                       training_rows: int = 20_000, block_rows: int = 20_000, query_rows: int = 5_000,
                       key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each query found: ``query_id``, ``rank`` from 1, ``key``, ``score``.

    Both inputs have ``key`` and ``vector``.  The centroids come from about ``training_rows`` vectors; every row
    is indexed.  Vectors and queries are dealt into blocks, and each pair of blocks is searched in one task, which visits the
    closest cells that hold ``share`` of its vectors.  Ties go to the smaller key.  Rows with a NULL key, and
    vectors that are NULL, zero, not finite throughout or not of the most frequent length, take no part.
    """
    sound = is_searchable(F.col(vector)) & F.col(key).isNotNull()
    vectors, queries = (f.where(sound).select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v")) for f in (vectors, queries))
    out = StructType([StructField("query_id", vectors.schema["id"].dataType), StructField(key, vectors.schema["id"].dataType), StructField("score", DoubleType())])
    sizes = vectors.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length, total = (sizes["n"], sizes["count"]) if sizes else (2, 0)
    vectors, queries = (f.where(F.size("v") == length) for f in (vectors, queries))
    sample = np.array([r[0] for r in bounded_sample(vectors, training_rows, "id").select("v").collect()] or [[0.0] * length])
    index = MultiIndex(cluster(sample[:, : length // 2], centroids), cluster(sample[:, length // 2:], centroids))
    blocks = -(-total // block_rows) or 1
    query_blocks = -(-queries.count() // query_rows) or 1

    def dealt(frame: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return (frame.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_count)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)).cast("array<bigint>"))))

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        rows = []
        if block.num_rows and asked.num_rows:
            rows = index.search(block["id"].to_numpy(), _matrix(block["v"], block.num_rows),
                                asked["id"].to_numpy(), _matrix(asked["v"], asked.num_rows), k, share)
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], block.schema.field("id").type),
                         key: pa.array(columns[1], block.schema.field("id").type), "score": pa.array(columns[2], pa.float64())})

    found = (dealt(vectors, "block", blocks, "query_block", query_blocks).groupBy("block", "query_block")
             .cogroup(dealt(queries, "query_block", query_blocks, "block", blocks).groupBy("block", "query_block"))
             .applyInArrow(search, out))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), key))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", key, "score")
