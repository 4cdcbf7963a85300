"""Exact top-k search by inner product with an impact-ordered index.

The index of a block of vectors holds postings (vector, component, value) in segments of
descending quantised impact, the binary magnitude of the value.  A search adds up scores
segment by segment, for the vectors that can still be among the best.  What the remaining
segments can still add to a vector is bounded by the norm of its unread components times that
of the query; a vector whose bound falls below the k-th best known score is out.  Once few
vectors are left they are rescored exactly, so a search stops early only on proof.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.llm.blocks import for_products, quantised_matrix, search_blocks, usable


class Block:
    """Vectors of one block and the impact of each component, by which their postings are read."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        if (np.diff(ids) == 0).any():
            kept = np.unique(np.column_stack([ids, vectors]), axis=0, return_index=True)[1]
            ids, vectors = ids[kept], vectors[kept]
        self.ids, self.vectors = ids, for_products(vectors)
        self.impact = np.frexp(np.abs(vectors).astype(np.float64))[1].astype(np.int8)
        self.energy = (vectors.astype(np.float64) ** 2).sum(axis=1)
        self.impacts = np.unique(self.impact[vectors != 0])[::-1]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, int]]:
        """The ``k`` best (query, vector, score) of this block per query, ties to the smaller id."""
        few, found = max(8 * k, len(self.ids) // 50), []
        weights = queries.astype(np.float64)
        norms, floor = np.sqrt((weights ** 2).sum(axis=1)), np.full(len(queries), -np.inf)
        possible = self.ids != query_ids[:, None]
        known, unread, active = np.zeros(possible.shape), self.energy.copy(), np.arange(len(queries))
        for impact in self.impacts:
            rows = np.flatnonzero(possible[active].any(axis=0))
            segment = np.where(self.impact[rows] == impact, self.vectors[rows], 0).astype(np.float64)
            known[np.ix_(active, rows)] += weights[active] @ segment.T
            unread[rows] -= (segment ** 2).sum(axis=1)
            rest, searching = np.sqrt(np.maximum(unread, 0)), []
            for q in active:
                left = np.flatnonzero(possible[q])
                most = known[q, left] + rest[left] * norms[q] * (1 + 1e-9) + 1e-3 + 1e-9 * norms[q]
                if len(left) > few:
                    leading = left[np.argpartition(known[q, left], -k)[-k:]]
                    floor[q] = max(floor[q], (self.vectors[leading] @ queries[q]).min())
                    possible[q, left[most < floor[q]]] = False
                if possible[q].sum() > few:
                    searching.append(q)
                else:
                    found += self._rescored(query_ids[q], queries[q], np.flatnonzero(possible[q]), k)
            active = np.array(searching, np.int64)
            if not len(active):
                break
        for q in active:
            found += self._rescored(query_ids[q], queries[q], np.flatnonzero(possible[q]), k)
        return found

    def _rescored(self, query_id: int, query: np.ndarray, rows: np.ndarray, k: int) -> list[tuple[int, int, int]]:
        scores = (self.vectors[rows] @ query).astype(np.int64)
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return [(int(query_id), i, s) for i, s in zip(self.ids[rows[best]].tolist(), scores[best].tolist())]


class _Search:
    """Answers batches of queries from one block of vectors, ``query_rows`` at a time."""

    def __init__(self, held: pa.Array, width: int, scale: int, k: int, query_rows: int):
        self.width, self.scale, self.k, self.query_rows = width, scale, k, query_rows
        self.block = Block(held.field("id").to_numpy(), quantised_matrix(held.field("v"), width, scale))

    def search(self, asked: pa.Array) -> pa.RecordBatch:
        found = []
        for start in range(0, len(asked), self.query_rows):
            some = asked.slice(start, self.query_rows)
            found += self.block.search(some.field("id").to_numpy(), quantised_matrix(some.field("v"), self.width, self.scale), self.k)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [()] * 3)],
                                          names=["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, queries: Column, k: int = 5, scale: int = 256, block_rows: int = 65_536,
          query_rows: int = 128) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; rows for which ``queries`` holds are the
    queries.  Scores are inner products of quantised components, ties go to the smaller id.
    Rows without an id and unusable vectors take no part, exact repeats count once, and a
    query never finds its own id.  An id with several vectors is searched as several, and
    asks with the smallest of them.
    """
    rows = (vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("v"), F.coalesce(queries, F.lit(False)).alias("asks"))
            .where(F.col("id").isNotNull() & usable(F.col("v"))))
    count, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    asked = rows.where("asks").groupBy("id").agg(F.min("v").alias("v"))
    found = search_blocks(rows.drop("asks"), asked, lambda held: _Search(held, width, scale, k, query_rows),
                          "query_id long, vec_id long, score long", count, block_rows)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
