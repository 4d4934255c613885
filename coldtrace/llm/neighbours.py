"""Nearest vectors by inner product, found in a low-dimensional stable projection.

Vectors get one more coordinate that gives all the same length, so that the largest inner
product is the smallest distance. Gaussian projections to eight dimensions are stable: a
projected squared distance, divided by the true one, follows a chi-square law. Projected
neighbours come from a kd-tree, nearest cells first, and are verified on the original vectors,
until the law says that a nearer vector would most likely have come up already.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldtrace.session import write_once

DIMENSIONS = 8
LEAF_ROWS = 128
#: Rows of one index block and of one query block; together they bound a task.
BLOCK_ROWS = 16384
QUERY_ROWS = 2048
_RESULT = "query_id long, vec_id long, score double"


def chi_square(x: float) -> float:
    """Chi-square distribution function with ``DIMENSIONS`` degrees of freedom (an even number)."""
    half, term, total = x / 2, 1.0, 1.0
    for i in range(1, DIMENSIONS // 2):
        term *= half / i
        total += term
    return 1 - np.exp(-half) * total


def stop_ratio(confidence: float) -> float:
    """Where the distribution function reaches ``confidence``."""
    lo, hi = 0.0, 1000.0
    while hi - lo > 1e-9:
        mid = (lo + hi) / 2
        lo, hi = (mid, hi) if chi_square(mid) < confidence else (lo, mid)
    return hi


class ProjectedTree:
    """A kd-tree over projected points: boxes of inner nodes, row numbers in leaves."""

    def __init__(self, points: np.ndarray):
        self.boxes: list[tuple[np.ndarray, np.ndarray]] = []
        self.below: list[tuple[int, int] | np.ndarray] = []
        self._add(points, np.arange(len(points)))

    def _add(self, points: np.ndarray, rows: np.ndarray) -> int:
        own = points[rows]
        low, high = own.min(axis=0), own.max(axis=0)
        node = len(self.boxes)
        self.boxes.append((low, high))
        self.below.append(rows)
        if len(rows) > LEAF_ROWS:
            order = np.argpartition(own[:, np.argmax(high - low)], len(rows) // 2)
            halves = rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]
            self.below[node] = (self._add(points, halves[0]), self._add(points, halves[1]))
        return node

    def leaves_from(self, point: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """Leaves by growing squared distance of their boxes from ``point``."""
        queue = [(self._distance(0, point), 0)]
        while queue:
            distance, node = heappop(queue)
            below = self.below[node]
            if isinstance(below, tuple):
                for child in below:
                    heappush(queue, (self._distance(child, point), child))
            else:
                yield distance, below

    def _distance(self, node: int, point: np.ndarray) -> float:
        low, high = self.boxes[node]
        gap = np.maximum(np.maximum(low - point, point - high), 0)
        return float(gap @ gap)


def search_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, confidence: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, ids, scores) of the nearest found in one block, by score and then id."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    most = squares.max()
    lifted = np.column_stack([vectors, np.sqrt(np.maximum(most - squares, 0))])
    turn = np.random.default_rng(11).standard_normal((lifted.shape[1], DIMENSIONS))
    tree = ProjectedTree(lifted @ turn)
    projected = queries @ turn[:-1]
    lengths = np.einsum("ij,ij->i", queries, queries)
    ratio = stop_ratio(confidence)
    for query_id, query, point, length in zip(query_ids, queries, projected, lengths):
        best_ids, best = np.empty(0, np.int64), np.empty(0)
        for distance, rows in tree.leaves_from(point):
            if len(best) == k and distance > ratio * max(length + most - 2 * best[-1], 0):
                break
            rows = rows[ids[rows] != query_id]
            scores = (vectors[rows] * query).sum(axis=1)
            if len(best) == k:
                rows, scores = rows[scores >= best[-1]], scores[scores >= best[-1]]
            if len(rows):
                best_ids, best = np.concatenate([best_ids, ids[rows]]), np.concatenate([best, scores])
                order = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[order], best[order]
        yield query_id, best_ids, best


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, confidence: float = 0.9
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found of ``vectors`` for each query.

    Both tables have vec_id and embedding. A query never finds its own vec_id; equal scores go
    by vec_id. ``confidence`` is the chi-square probability at which a search stops. Vectors
    that are null, all zero, of another length than most, or hold nulls or non-finite numbers
    take no part, and neither do rows without an id. Repeated rows count once. Index and
    queries are cut into blocks of bounded size, and every pair of blocks is one task's work.
    """

    def usable(table: DataFrame) -> DataFrame:
        values = F.col("embedding").cast("array<double>")
        fine = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        some = F.exists(values, lambda x: x != 0)
        return table.select("vec_id", values.alias("embedding")).filter(F.col("vec_id").isNotNull() & fine & some)

    rows = write_once(usable(vectors).dropDuplicates(["vec_id"]), "vectors")
    sizes = rows.agg(F.count("*"), F.mode(F.size("embedding"))).first()
    same = F.size("embedding") == F.lit(sizes[1] or 0)
    asked = write_once(usable(queries).filter(same).dropDuplicates(["vec_id"]), "query-vectors")
    n_blocks, n_asked = 1 + sizes[0] // BLOCK_ROWS, 1 + asked.count() // QUERY_ROWS

    def dealt(table: DataFrame, own: int, other: int, names: tuple[str, str]) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        return table.withColumn(names[0], F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int")).withColumn(names[1], every)

    def search(points: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(points) and len(wanted):
            blocks = [(t["vec_id"].to_numpy(), np.stack(t["embedding"].to_numpy())) for t in (points, wanted)]
            for query, ids, scores in search_block(*blocks[0], *blocks[1], k, confidence):
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    left = dealt(rows.filter(same), n_blocks, n_asked, ("block", "part")).groupBy("block", "part")
    right = dealt(asked, n_asked, n_blocks, ("part", "block")).groupBy("block", "part")
    nearest = left.cogroup(right).applyInPandas(search, _RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = nearest.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
