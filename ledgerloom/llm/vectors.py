"""What the vector searches share: usable vectors, blocks of them, and merging of hits."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(table: DataFrame, key: str, vector: str, *, zeros: bool = True) -> DataFrame:
    """One row per key with ``id`` and ``vector`` (array of double).

    Vectors that are null, empty or hold null or non-finite components take no part, nor do
    null keys, vectors of another length than most, and zero vectors unless ``zeros``.  Of rows
    that repeat a key the least vector counts.
    """
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = table.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & (F.size("vector") > 0) & ~bad)
    if not zeros:
        rows = rows.where(F.exists("vector", lambda x: x != 0))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if lengths:
        rows = rows.where(F.size("vector") == lengths[0].n)
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def block_of(column: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")


class Best:
    """The k best hits of each query: highest score first, ties to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in a matrix of scores of some queries against rows with ascending ids."""
        k = self.scores.shape[1]
        live = scores.max(axis=1) >= self.scores[queries, -1]
        if not live.any():
            return
        queries, scores = queries[live], scores[live]
        first = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        all_scores = np.hstack([self.scores[queries], np.take_along_axis(scores, first, 1)])
        all_ids = np.hstack([self.ids[queries], np.where(np.take_along_axis(scores, first, 1) > -np.inf, ids[first],
                                                         np.iinfo(np.int64).max)])
        order = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
        self.scores[queries] = np.take_along_axis(all_scores, order, 1)
        self.ids[queries] = np.take_along_axis(all_ids, order, 1)

    def rows(self, query_ids: np.ndarray) -> dict[str, np.ndarray]:
        """Hits as columns query_id, rank, vec_id, score."""
        q, r = np.nonzero(self.scores > -np.inf)
        return {"query_id": query_ids[q], "rank": (r + 1).astype(np.int32), "vec_id": self.ids[q, r],
                "score": self.scores[q, r]}
