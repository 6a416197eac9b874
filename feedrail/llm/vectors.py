"""Nearest neighbours by collision counting over sorted random projections.

Each block of vectors is projected on many random lines, and the values on
each line are sorted. A query opens a window around its own value on every
line and counts how often each vector falls inside. Windows widen by a fixed
factor (virtual rehashing: no new hash tables) until enough vectors collide on
``COLLISIONS`` of the lines; only those are compared exactly. Every block of
queries meets every block of vectors, and the best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedrail.sources.tables import read_table

LINES = 64
#: Share of the lines on which a vector must fall into the query's window to be compared.
COLLISIONS = 0.5
#: First half-width of a window, in standard deviations of the projected values, and how it widens.
WIDTH, WIDEN = 0.6, 1.12
#: A query is done with a block once this share of its vectors, and this many at least, are compared.
COMPARED = 0.3
COMPARED_ROWS = 800
#: Vectors over this many times the median length are compared with every query.
LONG = 1.5
#: Rows of a block of vectors (places on a line are 16-bit numbers) and of a block of queries.
BLOCK_ROWS = 8192
QUERY_ROWS = 2048


def _lines(dimensions: int) -> np.ndarray:
    """Random directions in groups at right angles, which repeat each other less than independent ones."""
    draw = np.random.default_rng(7)
    groups = [np.linalg.qr(draw.standard_normal((dimensions, dimensions)))[0] for _ in range(-(-LINES // dimensions))]
    return np.concatenate(groups, axis=1)[:, :LINES]


class SortedLines:
    """Sorted projections of one block of vectors, by direction. All lines lie in one ascending array."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.lines = _lines(vectors.shape[1] + 1)
        # One more component gives vectors the same length; then the nearest angles are the largest products.
        # Vectors that are much longer than most would blur all other angles, so they are always compared.
        length = np.linalg.norm(vectors, axis=1)
        most = LONG * np.median(length)
        self.long = length > most
        scale = np.where(self.long, length, length[~self.long].max())
        rest = np.sqrt(np.maximum(0, 1 - (length / scale) ** 2))
        values = np.column_stack([vectors / scale[:, None], rest]) @ self.lines
        self.spread = values.std() or 1.0
        # Projections of unit vectors lie between -1 and 1, so lines three apart never meet.
        self.shift = 3.0 * np.arange(LINES)
        order = np.argsort(values, axis=0, kind="stable")
        self.values = (np.take_along_axis(values, order, axis=0) + self.shift).T.ravel()
        # Each vector's place on each line: a window of a line is a range of places.
        self.places = np.argsort(order, axis=0).T.astype(np.uint16)

    def candidates(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """Positions of the vectors that collide with the query often enough."""
        n = len(self.vectors)
        wanted = min(n, max(wanted, COMPARED_ROWS, int(COMPARED * n)))
        centre = (query / np.linalg.norm(query)) @ self.lines[:-1] + self.shift
        first = n * np.arange(LINES)
        half = WIDTH * self.spread
        while True:
            reach = min(half, 2.5)
            low = np.searchsorted(self.values, np.maximum(centre - reach, self.shift - 1.5)) - first
            high = np.searchsorted(self.values, np.minimum(centre + reach, self.shift + 1.5)) - first
            inside = self.places - low.astype(np.uint16)[:, None] < (high - low).astype(np.uint16)[:, None]
            near = np.flatnonzero(self.long | (inside.view(np.uint8).sum(axis=0, dtype=np.uint8) >= COLLISIONS * LINES))
            if len(near) >= min(n, wanted + self.long.sum()) or half > 2.5:
                return near
            half *= WIDEN


def _search(k: int, exact: bool):
    def run(key, left, right):
        # left: one block of vectors, right: one block of queries; both have a bounded number of rows
        if not len(left) or not len(right):
            return _frame([], [], [])
        index = SortedLines(np.stack(left["vector"]).astype(np.float64))
        ids = left["id"].to_numpy()
        queries, found, scores = [], [], []
        for q, vector in zip(right["id"], right["vector"]):
            vector = np.asarray(vector, np.float64)
            near = np.arange(len(ids)) if exact else index.candidates(vector, k + 1)
            near = near[ids[near] != q]
            if len(near) > k:  # a fast product first; rounding can't drop one of the best
                about = index.vectors[near] @ vector
                near = near[about >= np.partition(about, -k)[-k] - 1e-9 * (1 + abs(about).max())]
            score = (index.vectors[near] * vector).sum(axis=1)  # alike for equal vectors
            best = np.lexsort((ids[near], -score))[:k]
            queries.append(np.full(len(best), q))
            found.append(ids[near][best])
            scores.append(score[best])
        return _frame(np.concatenate(queries), np.concatenate(found), np.concatenate(scores))

    return run


def _frame(queries, found, scores):
    return pd.DataFrame({"query_id": np.asarray(queries, np.int64), "vec_id": np.asarray(found, np.int64),
                         "score": np.asarray(scores, np.float64)})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id",
            vector_column: str = "embedding", exact: bool = False) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; a query
    doesn't find its own id, and ties go to the smaller id. Vectors that are
    NULL, zero, of another length than most, or hold a NULL or non-finite
    component take no part on either side. Fewer than ``k`` candidates are all
    returned. Rows with one id are one query or candidate each, but share a list of ``k``. The index finds
    97 of 100 neighbours or more among random vectors, of equal or unequal lengths; ``exact`` compares every
    query with every vector instead. Scores are of the vectors as they are.
    """
    spark = vectors.sparkSession
    kind = "id long, vector array<double>"
    lengths = vectors.groupBy(F.size(vector_column).alias("n")).count().where("n > 0").orderBy(
        F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def usable(df: DataFrame) -> DataFrame:
        own = df.select(F.col(id_column).cast("long").alias("id"),
                        F.col(vector_column).cast("array<double>").alias("vector")).where("id IS NOT NULL")
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return own.where((F.size("vector") == lengths.n) & finite & F.exists("vector", lambda x: x != 0))

    def blocks(df: DataFrame, rows: int, name: str) -> tuple[DataFrame, int]:
        """Rows dealt out by a hash of the id to blocks of about equal size."""
        n = max(1, -(-df.count() // rows))
        return df.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")), n

    base, n_base = blocks(usable(vectors), BLOCK_ROWS, "block")
    asked, n_asked = blocks(usable(queries), QUERY_ROWS, "part")
    base = base.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_asked - 1))))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_base - 1))))
    best = base.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInPandas(
        _search(k, exact), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every row whose id is divisible by 20."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
