"""Nearest neighbours by cosine, found by counting collisions along random directions.

Every vector is projected on a number of random directions, and the values along each
direction are sorted.  Around a query's own value a window is opened on every direction;
a vector within a distance R falls into most of the windows that are wide enough for R.
Vectors that collide with the query often enough are verified with their exact cosine.
If that doesn't yield k neighbours within R, R grows and all windows are widened, which
only adds the values at their edges.

Vectors and queries are dealt into blocks of bounded size; each task searches one block of
vectors for one block of queries, and the best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIRECTIONS = 60
# A vector at distance R lies in a window of this half-width times R with probability 0.82,
# so it reaches 70 % of the windows in 99 of 100 cases.
HALF_WIDTH = 1.35
THRESHOLD = 0.7
FIRST_RADIUS = 0.3
GROWTH = 1.25

VECTORS_PER_BLOCK = 100_000
QUERIES_PER_BLOCK = 500


class CollisionIndex:
    """Sorted projections of the vectors of one block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.norms = np.sqrt((self.vectors ** 2).sum(axis=1))
        self.directions = np.random.default_rng(7).standard_normal((vectors.shape[1], DIRECTIONS))
        values = (self.vectors / self.norms[:, None]) @ self.directions
        self.sorted_rows = np.ascontiguousarray(np.argsort(values, axis=0).T)
        self.sorted_values = np.take_along_axis(values.T, self.sorted_rows, axis=1)

    def search(self, own_id, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the k nearest vectors found, without the query's own."""
        norm = np.sqrt((query ** 2).sum())
        centre = (query / norm) @ self.directions
        collisions = np.zeros(len(self.ids), np.int16)
        open_rows = self.ids != own_id
        low = high = np.array([np.searchsorted(v, c) for v, c in zip(self.sorted_values, centre)])
        found, scores = np.empty(0, np.int64), np.empty(0)
        radius = FIRST_RADIUS
        while open_rows.any():
            reach = HALF_WIDTH * radius
            new_low, new_high = low.copy(), high.copy()
            for i, (rows, values) in enumerate(zip(self.sorted_rows, self.sorted_values)):
                new_low[i], new_high[i] = np.searchsorted(values, (centre[i] - reach, centre[i] + reach))
                collisions[rows[new_low[i]:low[i]]] += 1
                collisions[rows[high[i]:new_high[i]]] += 1
            low, high = new_low, new_high
            # unit vectors are at most 2 apart: past that, whatever is left is verified
            due = np.flatnonzero(open_rows & ((collisions >= THRESHOLD * DIRECTIONS) | (radius > 2)))
            open_rows[due] = False
            cosines = (self.vectors[due] * query).sum(axis=1) / (self.norms[due] * norm)
            found, scores = np.concatenate([found, due]), np.concatenate([scores, cosines])
            best = np.lexsort((found, -scores))[:k]
            found, scores = found[best], scores[best]
            if len(found) == k and 2 - 2 * scores[-1] <= radius ** 2:
                break
            radius *= GROWTH
        return self.ids[found], scores


def usable(vector: Column | str) -> Column:
    """True for vectors that have a direction: not null, all components finite, not all zero."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(odd, F.lit(True)) & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest vectors found for each query.

    Both tables have (vec_id, embedding); ``score`` is the cosine in double precision,
    ties go to the smaller id, and a vector with the query's own id is no candidate.
    Vectors that are null, zero or not finite take no part, nor do null ids; vectors are
    compared with those of their own length.  Repeated rows count as several vectors.
    """
    parts = [df.where(usable("embedding") & F.col("vec_id").isNotNull()).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.size("embedding").alias("dims"))
        for df in (vectors, queries)]
    blocks = [max(1, -(-df.count() // size)) for df, size in zip(parts, (VECTORS_PER_BLOCK, QUERIES_PER_BLOCK))]
    dealt = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(1))
    own = [F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n)) if n > 1 else dealt for n in blocks]
    every = [F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in blocks]
    vectors = parts[0].select("*", own[0].alias("v"), every[1].alias("q"))
    queries = parts[1].select("*", own[1].alias("q"), every[0].alias("v"))

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(block) and len(asked):
            index = CollisionIndex(block["vec_id"].to_numpy(), np.stack(block["embedding"]))
            for query_id, query in zip(asked["vec_id"], asked["embedding"]):
                ids, scores = index.search(query_id, np.asarray(query), k)
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ("dims", "v", "q")
    found = vectors.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
