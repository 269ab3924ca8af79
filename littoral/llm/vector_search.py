"""Nearest vectors by largest inner product, through collisions on single projections.

Vectors are dealt into segments. In a segment every random projection has a
sorted array of its own. A query looks at a window around its own value in each
array and counts, for every vector, the windows that hold it. Vectors near the
query collide with it more often, so those above a threshold are compared with
the query by their exact inner product. Windows start narrow and grow in
proportion to a radius until the k-th best vector lies within that radius:
the threshold is set so that a vector at the radius passes it with probability
``CATCH``, whatever the radius.

An inner product is a distance once every vector of a segment gets one more
component that gives all of them the same length, and the query is scaled to
that length with 0 in its place.

Each query meets each segment once, in groups of bounded size, so the work is
in proportion to queries times vectors.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from littoral.tables import read_table

TOP = 20
# A vector is a query if its id is divisible by this.
QUERY_EVERY = 20

PROJECTIONS = 200
# Half the width of a window, in radii.
HALF_WIDTH = 2.2
# Share of the vectors at the radius that pass the collision threshold.
CATCH = 0.95
# Growth of the radius from one round to the next.
GROWTH = 1.12

SEGMENT_VECTORS = 8_192
GROUP_QUERIES = 1_024


@lru_cache(maxsize=4)
def _projections(size: int) -> np.ndarray:
    return np.random.default_rng(11).standard_normal((size, PROJECTIONS))


def collision_threshold(projections: int = PROJECTIONS, half_width: float = HALF_WIDTH, catch: float = CATCH) -> int:
    """Most collisions that a vector at the radius reaches with probability ``catch``."""
    inside = math.erf(half_width / math.sqrt(2))
    share = 0.0
    for hits in range(projections, 0, -1):
        share += math.comb(projections, hits) * inside**hits * (1 - inside) ** (projections - hits)
        if share >= catch:
            return hits
    return 0


class Segment:
    """Vectors with a sorted array of their values on each projection."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.length = math.sqrt(squares.max())
        rest = np.sqrt(np.maximum(squares.max() - squares, 0))
        directions = _projections(self.vectors.shape[1] + 1)
        values = (np.column_stack([self.vectors, rest]) @ directions).T
        self.order = np.argsort(values, axis=1, kind="stable")
        self.values = np.take_along_axis(values, self.order, axis=1)
        self.directions = directions[:-1]
        self.threshold = collision_threshold()

    def windows(self, places: np.ndarray, half_widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and row after the window of each query (down) in each sorted array (across)."""
        pairs = [np.searchsorted(values, [place - half_widths, place + half_widths])
                 for values, place in zip(self.values, places.T, strict=True)]
        return tuple(np.stack(pairs, axis=-1))

    def collisions(self, first: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Number of windows of one query that hold each vector."""
        n = len(self.ids)
        wide = after - first > n // 2  # the rows outside a wide window are fewer to count
        inside = [self.order[j, first[j]:after[j]] for j in np.flatnonzero(~wide)]
        outside = [rows for j in np.flatnonzero(wide) for rows in (self.order[j, :first[j]], self.order[j, after[j]:])]
        none = np.zeros(0, np.int64)
        return (np.count_nonzero(wide) + np.bincount(np.concatenate([none, *inside]), minlength=n)
                - np.bincount(np.concatenate([none, *outside]), minlength=n))

    def products(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact inner products; equal vectors give equal values."""
        return (self.vectors[rows] * query).sum(axis=1)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and inner products of the k best vectors for each query, its own id left out."""
        scales = self.length / np.sqrt(np.einsum("ij,ij->i", queries, queries))
        places = (queries * scales[:, None]) @ self.directions
        compared = self.ids[None, :] == query_ids[:, None]
        found = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries)
        radius = np.full(len(queries), self.first_radius(queries, scales, k))
        active = np.arange(len(queries))
        while len(active):
            first, after = self.windows(places[active], HALF_WIDTH * radius[active])
            unfinished = []
            for q, lo, hi in zip(active, first, after, strict=True):
                new = np.flatnonzero((self.collisions(lo, hi) >= self.threshold) & ~compared[q])
                compared[q, new] = True
                rows = np.concatenate([found[q][0], new])
                scores = np.concatenate([found[q][1], self.products(new, queries[q])])
                best = np.lexsort((self.ids[rows], -scores))[:k]
                found[q] = rows[best], scores[best]
                # Distance from the query to its k-th best vector, all at the segment's common length.
                reach = math.inf
                if len(best) == k:
                    reach = math.sqrt(max(2 * self.length**2 - 2 * scales[q] * scores[best[-1]], 0))
                if reach > radius[q] and not compared[q].all():
                    radius[q] = min(radius[q] * GROWTH, reach)
                    unfinished.append(q)
            active = np.array(unfinished, dtype=np.int64)
        return [(self.ids[rows], scores) for rows, scores in found]

    def first_radius(self, queries: np.ndarray, scales: np.ndarray, k: int) -> float:
        """Where all queries start: the median distance to the k-th best vector among a few of them."""
        step = max(1, len(queries) // 8)
        products = queries[::step] @ self.vectors.T * scales[::step, None]
        kth = np.partition(products, -min(k, len(self.ids)), axis=1)[:, -min(k, len(self.ids))]
        return math.sqrt(max(2 * self.length**2 - 2 * np.median(kth), 1e-4 * self.length**2))


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) rows with an id and a finite vector other than 0; repeated ids keep their least vector."""
    vector = F.col(vector_col).cast("array<double>")
    fits = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (table.select(F.col(id_col).cast("bigint").alias("id"), vector.alias("vector"))
            .filter(F.col("id").isNotNull() & fits & F.exists("vector", lambda v: v != 0))
            .groupBy("id").agg(F.min("vector").alias("vector")))


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return np.concatenate([chunk.flatten().to_numpy() for chunk in column.chunks]).reshape(-1, size)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = TOP, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The k vectors with the largest inner product with each query: query_id, rank, ``id_col``, score.

    Equal scores rank by ascending id. A query is compared with all vectors of
    its own dimension but the one with its own id. Vectors that are null, zero
    or hold a null or non-finite component take no part; fewer than k
    candidates give fewer rows.
    """
    vectors, queries = (usable_vectors(t, id_col, vector_col) for t in (vectors, queries))
    segments = max(1, -(-vectors.count() // SEGMENT_VECTORS))
    groups = max(1, -(-queries.count() // GROUP_QUERIES))
    key = [F.size("vector").alias("dimension"), "segment", "group", "id", "vector"]

    def dealt(table: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return (table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)).cast("array<bigint>")))
                .select(*key))

    def search(found: tuple, candidates: pa.Table, asked: pa.Table) -> pa.Table:
        size = found[0].as_py()
        out = []
        if candidates.num_rows and asked.num_rows:
            segment = Segment(candidates["id"].to_numpy(), _matrix(candidates["vector"], size))
            query_ids = asked["id"].to_numpy()
            near = segment.search(query_ids, _matrix(asked["vector"], size), k)
            out = [(np.full(len(ids), q), ids, scores) for q, (ids, scores) in zip(query_ids, near, strict=True)]
        ids, near, scores = (np.concatenate(c) for c in zip(*out, strict=True)) if out else ([], [], [])
        return pa.table({"query_id": pa.array(ids, pa.int64()), "id": pa.array(near, pa.int64()),
                         "score": pa.array(scores, pa.float64())})

    by = ["dimension", "segment", "group"]
    found = (dealt(vectors, "segment", segments, "group", groups).groupBy(*by)
             .cogroup(dealt(queries, "group", groups, "segment", segments).groupBy(*by))
             .applyInArrow(search, "query_id bigint, id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def nearest_embeddings_query(spark: SparkSession, tables: str) -> DataFrame:
    """The nearest embeddings of every row whose id is divisible by 20, among all rows."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest_vectors(vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0))
