"""Hard negatives for contrastive training, by an exact search of an inverted multi-index.

For each anchor, its positives are the best-scoring vectors of its own label; the hard
negatives of a positive are vectors of other labels that score nearly as well as it does.

Vectors are split in two halves, each with a codebook of its own, and a pair of codewords
forms a cell.  A half's score is at most that of its codeword plus the codeword's radius times
the length of the query's half, so the two half bounds add up to a bound for the whole cell.
A heap merges the two sorted lists of half bounds and visits cells from the highest bound down.
A search ends when the bound of the next cell proves that no unseen vector can enter any of the
windows it has to fill, so its result is that of a comparison with every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlake.llm.blocks import for_products, quantised_matrix, search_blocks, usable
from chainlake.llm.text import stored

FIRST_VISIT = 256  # vectors scored at once; doubles with each visit


def codebook(vectors: np.ndarray, size: int, rounds: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Centres of up to ``size`` clusters, and each vector's nearest centre."""
    centres = np.unique(vectors[np.linspace(0, len(vectors) - 1, min(size, len(vectors))).astype(int)], axis=0)
    for turn in range(rounds + 1):
        nearest = ((centres ** 2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)
        if turn < rounds:
            for code in np.unique(nearest):
                centres[code] = vectors[nearest == code].mean(axis=0)
    return centres, nearest


class MultiIndex:
    """Vectors in cells, one for each pair of codewords."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codewords: int = 16):
        if (np.diff(ids) == 0).any():
            kept = np.unique(np.column_stack([ids, labels, vectors]), axis=0, return_index=True)[1]
            ids, labels, vectors = ids[kept], labels[kept], vectors[kept]
        self.half, self.books, cells = vectors.shape[1] // 2, [], np.zeros(len(ids), np.int64)
        self.longest = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1)).max(initial=0)
        for part in (vectors[:, :self.half], vectors[:, self.half:]) if len(ids) else ():
            part = part.astype(np.float64)
            centres, nearest = codebook(part, codewords)
            radius = np.zeros(len(centres))
            np.maximum.at(radius, nearest, np.sqrt(((part - centres[nearest]) ** 2).sum(axis=1)))
            self.books.append((centres, radius))
            cells = cells * len(centres) + nearest
        order = np.argsort(cells, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], for_products(vectors[order])
        count = len(self.books[0][0]) * len(self.books[1][0]) if self.books else 0
        self.starts = np.searchsorted(cells[order], np.arange(count + 1))

    def visits(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Row numbers in falling order of their cells' bounds, each time with the bound of all rows still to come."""
        if not self.books:
            return
        query = query.astype(np.float64)
        slack = 1e-3 + 1e-9 * self.longest * np.linalg.norm(query)  # rounding never lowers a bound below a score
        bounds = [centres @ part + radius * np.linalg.norm(part) + slack
                  for (centres, radius), part in zip(self.books, (query[:self.half], query[self.half:]))]
        (left, right), (a, b) = [np.argsort(-x) for x in bounds], bounds
        heap, gathered, waiting, wanted = [(-(a[left[0]] + b[right[0]]), 0, 0)], [], 0, FIRST_VISIT
        while heap:
            _, i, j = heappop(heap)
            if j == 0 and i + 1 < len(left):
                heappush(heap, (-(a[left[i + 1]] + b[right[0]]), i + 1, 0))
            if j + 1 < len(right):
                heappush(heap, (-(a[left[i]] + b[right[j + 1]]), i, j + 1))
            cell = left[i] * len(right) + right[j]
            gathered.append(np.arange(self.starts[cell], self.starts[cell + 1]))
            waiting += len(gathered[-1])
            if waiting >= wanted or not heap:
                yield np.concatenate(gathered), -heap[0][0] if heap else -np.inf
                gathered, waiting, wanted = [], 0, 2 * wanted

    def best(self, query: np.ndarray, rows: np.ndarray, most: int, scores: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` best of ``rows`` and their scores, ties to the smaller id."""
        scores = self.scores(query, rows) if scores is None else scores
        order = np.lexsort((self.ids[rows], -scores))[:most]
        return rows[order], scores[order]

    def scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return (self.vectors[rows] @ query).astype(np.int64)


def positives_of(index: MultiIndex, anchor: int, label: int, query: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor's best rows of its own label."""
    rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for seen, bound in index.visits(query):
        seen = seen[(index.labels[seen] == label) & (index.ids[seen] != anchor)]
        rows, scores = index.best(query, np.concatenate([rows, seen]), most, np.concatenate([scores, index.scores(query, seen)]))
        if len(rows) == most and scores[-1] > bound:
            break
    return rows, scores


def negatives_of(index: MultiIndex, label: int, query: np.ndarray, positives: np.ndarray, most: int,
                 window: tuple[int, int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each positive score, the best rows of other labels between ``window`` per cent of it."""
    low, high = positives * window[0], positives * window[1]
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(positives)
    filling = np.flatnonzero(low <= high)  # a negative score has no window
    for seen, bound in index.visits(query) if len(filling) else ():
        seen = seen[index.labels[seen] != label]
        scores, left = index.scores(query, seen), []
        for at in filling:
            inside = (low[at] <= 100 * scores) & (100 * scores <= high[at])
            rows, best = (np.concatenate(pair) for pair in zip(found[at], (seen[inside], scores[inside])))
            found[at] = index.best(query, rows, most, best)
            full = len(found[at][0]) == most and found[at][1][-1] > bound
            if not full and 100 * bound >= low[at]:
                left.append(at)
        filling = left
        if not filling:
            break
    return found


def _columns(names: str, rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * len(names.split()))], names=names.split())


class _Search:
    """Answers batches of anchors from one block of vectors: with their positives' scores, the negatives, otherwise the positives."""

    def __init__(self, held: pa.Array, width: int, scale: int, most: int, window: tuple[int, int]):
        self.width, self.scale, self.most, self.window = width, scale, most, window
        self.index = MultiIndex(held.field("id").to_numpy(), held.field("label").to_numpy(),
                                quantised_matrix(held.field("v"), width, scale))

    def search(self, asked: pa.Array) -> pa.RecordBatch:
        ids, labels = asked.field("id").to_pylist(), asked.field("label").to_pylist()
        vectors, index, out = quantised_matrix(asked.field("v"), self.width, self.scale), self.index, []
        if "positives" not in [f.name for f in asked.type]:
            for anchor, label, query in zip(ids, labels, vectors):
                rows, scores = positives_of(index, anchor, label, query, self.most)
                out += [(anchor, i, s) for i, s in zip(index.ids[rows].tolist(), scores.tolist())]
            return _columns("anchor_id positive_id positive_score", out)
        for anchor, label, query, positives in zip(ids, labels, vectors, asked.field("positives").to_pylist()):
            scores = np.array([p["positive_score"] for p in positives], np.int64)
            for positive, (rows, found) in zip(positives, negatives_of(index, label, query, scores, self.most, self.window)):
                out += [(anchor, positive["positive_id"], positive["positive_score"], i, s) for i, s in zip(index.ids[rows].tolist(), found.tolist())]
        return _columns("anchor_id positive_id positive_score negative_id negative_score", out)


def mine(spark: SparkSession, vectors: DataFrame, anchors: Column, most: int = 5, window: tuple[int, int] = (80, 100),
         scale: int = 256, block_rows: int = 131_072) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` has ``vec_id``, ``embedding`` and an integer ``label``; rows for which ``anchors``
    holds are the anchors.  Scores are inner products of quantised components, ties go to the
    smaller id.  Each anchor has up to ``most`` positives and each positive up to ``most``
    negatives, whose score lies between ``window`` per cent of the positive's; a positive that
    scores below 0 has none.  Rows without an id, a label or a usable vector take no part,
    exact repeats count once, and an anchor never finds its own id.  An id with several
    vectors is searched as several, and as an anchor has the smallest of them.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("v"),
                          F.coalesce(anchors, F.lit(False)).alias("asks")).where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("v")))
    count, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    asked = rows.where("asks").groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.*")
    held = rows.drop("asks")

    def searched(queries: DataFrame, schema: str) -> DataFrame:
        return search_blocks(held, queries, lambda block: _Search(block, width, scale, most, window), schema, count, block_rows)

    def first(found: DataFrame, keys: list[str], kind: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    positives = first(searched(asked, "anchor_id long, positive_id long, positive_score long"), ["anchor_id"], "positive")
    wanted = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    queries = stored(spark, asked.join(wanted, "id"), "anchors")
    found = searched(queries, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return first(found, ["anchor_id", "positive_id"], "negative").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
