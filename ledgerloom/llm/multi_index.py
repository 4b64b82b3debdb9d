"""Approximate search for the largest inner products with an inverted multi-index."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.common import cut_lineage
from ledgerloom.llm.vectors import Best, block_of, usable


def centroids(points: np.ndarray, k: int, passes: int = 12) -> np.ndarray:
    """k-means with a fixed start: rows spread evenly over the sample."""
    middles = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)]
    for _ in range(passes):
        own = nearest_centroid(points, middles)
        sums = np.zeros_like(middles)
        np.add.at(sums, own, points)
        counts = np.bincount(own, minlength=len(middles))[:, None]
        middles = np.where(counts > 0, sums / np.maximum(counts, 1), middles)
    return middles


def nearest_centroid(points: np.ndarray, middles: np.ndarray) -> np.ndarray:
    return (points @ middles.T - (middles**2).sum(1) / 2).argmax(1)


def cells_in_order(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
    """All pairs (i, j) by falling left[i] + right[j], found with a heap as they are needed."""
    a, b = np.argsort(-left, kind="stable"), np.argsort(-right, kind="stable")
    heap = [(-(left[a[0]] + right[b[0]]), 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (-(left[a[i]] + right[b[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-(left[a[i + 1]] + right[b[0]]), i + 1, 0))


def nearest_approximate(table: DataFrame, is_query: str, key: str = "vec_id", vector: str = "embedding", *, k: int = 20,
                        centres: int = 32, visit: float = 0.6, sample: int = 20_000, block_rows: int = 8192) -> DataFrame:
    """Return about the ``k`` largest inner products of each query: query_id, rank, vec_id, score.

    Each half of a vector goes to one of ``centres`` centroids, fitted on at most about
    ``sample`` rows; the pair is its cell, and every row is indexed.  A query walks the cells
    from the best sum of its two halves' products with the centroids until they hold
    the share ``visit`` of all rows, and at least ``k + 1`` rows, and scores their rows by
    the original vectors in double precision.  Vectors without any clusters need a high
    share for a recall above 0.9; clustered ones do with far less.

    ``is_query`` is a condition on ``id``.  Ties go to the smaller id; ``usable`` says which
    rows take part (zero vectors don't).  Cells with many rows are split into blocks, and
    queries stream past each block, so neither has to fit in memory as a whole.
    """
    rows = cut_lineage(usable(table, key, vector, zeros=False))
    total = rows.count()
    if total == 0:
        return rows.selectExpr("id as query_id", "1 as rank", "id as vec_id", "cast(0 as double) as score")
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1.0, sample / total) * (1 << 30))
    fitted = np.array([r.vector for r in rows.where(draw).orderBy("id").select("vector").collect()]
                      or [rows.orderBy("id").first().vector])
    half = fitted.shape[1] // 2
    left, right = centroids(fitted[:, :half], centres), centroids(fitted[:, half:], centres)

    @F.pandas_udf("int")
    def cell(vectors: pd.Series) -> pd.Series:
        x = np.array(vectors.tolist())
        return pd.Series(nearest_centroid(x[:, :half], left) * len(right) + nearest_centroid(x[:, half:], right))

    placed = rows.withColumn("cell", cell("vector"))
    sizes = np.zeros(len(left) * len(right), np.int64)
    for r in placed.groupBy("cell").count().collect():  # at most centres squared rows
        sizes[r.cell] = r["count"]
    # Neighbouring cells share a shelf; a shelf of many rows is split into blocks by id.
    shelf_of = np.cumsum(sizes) // block_rows
    parts = -(-np.bincount(shelf_of, weights=sizes).astype(int) // block_rows)
    least = max(visit * total, k + 1)

    @F.pandas_udf("array<struct<shelf:int,part:int,cells:array<int>>>")
    def walk(vectors: pd.Series) -> pd.Series:
        out = []
        for v in vectors:
            seen, chosen = 0, {}
            for i, j in cells_in_order(left @ v[:half], right @ v[half:]):
                at = i * len(right) + j
                if sizes[at]:
                    chosen.setdefault(int(shelf_of[at]), []).append(at)
                    seen += sizes[at]
                if seen >= least:
                    break
            out.append([{"shelf": s, "part": p, "cells": c} for s, c in chosen.items() for p in range(parts[s])])
        return pd.Series(out)

    shelves = F.array(*[F.lit(int(s)) for s in shelf_of])
    widths = F.array(*[F.lit(int(p)) for p in parts])
    stock = placed.withColumn("shelf", F.get(shelves, "cell")).select(
        "shelf", F.pmod(F.xxhash64("id"), F.greatest(F.get(widths, "shelf"), F.lit(1))).cast("int").alias("part"),
        F.lit(0).alias("asks"), "id", "vector", F.array("cell").alias("cells"))
    asked = rows.where(is_query).select("id", "vector", F.explode(walk("vector")).alias("to")).select(
        "to.shelf", "to.part", F.lit(1).alias("asks"), "id", "vector", "to.cells")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, stored, lists = None, [], None
        for batch in batches:
            for at, rows in batch.groupby(["shelf", "part", "asks"], sort=True):
                if at[:2] != block:
                    block, stored, lists = at[:2], [], None
                if not at[2]:
                    stored.append(rows)
                elif stored:
                    if lists is None:
                        own = pd.concat(stored).sort_values("id")
                        ids, points = own["id"].to_numpy(), np.array(own["vector"].tolist())
                        lists = pd.Series(np.arange(len(own))).groupby(own["cells"].str[0].to_numpy()).indices
                    yield pd.DataFrame(_score(rows, ids, points, lists, k))

    merged = (stock.union(asked).repartition("shelf", "part").sortWithinPartitions("shelf", "part", "asks")
              .mapInPandas(run, "query_id long, rank int, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _score(asked: pd.DataFrame, ids: np.ndarray, points: np.ndarray, lists: dict, k: int) -> dict[str, np.ndarray]:
    """Score the rows of every cell against the queries that visit it, and keep each query's best."""
    queries, own = np.array(asked["vector"].tolist()), asked["id"].to_numpy()
    visitors: dict[int, list[int]] = {}
    for row, cells in enumerate(asked["cells"]):
        for c in cells:
            visitors.setdefault(c, []).append(row)
    best = Best(len(own), k)
    for at in range(0, len(own), 256):
        scores = np.full((min(256, len(own) - at), len(ids)), -np.inf)
        for c, rows in visitors.items():
            here = np.array([r - at for r in rows if at <= r < at + 256], dtype=int)
            if c in lists and len(here):
                scores[np.ix_(here, lists[c])] = queries[here + at] @ points[lists[c]].T
        scores[own[at:at + 256, None] == ids[None, :]] = -np.inf
        best.offer(np.arange(at, at + len(scores)), scores, ids)
    return best.rows(own)
