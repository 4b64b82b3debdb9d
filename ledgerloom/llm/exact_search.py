"""Exact search for the largest inner products with cover trees over queries and data."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.vectors import Best, block_of, usable

LEAF = 64


class CoverTree:
    """Nodes hold a centre, a covering radius and a contiguous range of rows.

    A node's rows are covered by balls of two thirds of its radius whose centres lie
    further apart than that; each ball is a child.  Rows that would need nearly as many
    balls as there are rows have no structure to use and stay together as a leaf.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.centres, self.radii, self.spans, self.children = [], [], [], []
        order: list[np.ndarray] = []
        self._add(points, np.arange(len(points)), order, 0)
        at = np.concatenate(order)
        self.ids, self.points = ids[at], points[at]

    def _add(self, points: np.ndarray, rows: np.ndarray, order: list, start: int) -> int:
        node, centre = len(self.radii), points[rows[0]]
        far = np.linalg.norm(points[rows] - centre, axis=1)
        self.centres.append(centre)
        self.radii.append(float(far.max()))
        self.spans.append((start, start + len(rows)))
        self.children.append([])
        balls = self._cover(points, rows, self.radii[node] / 1.5) if len(rows) > LEAF and far.max() > 0 else []
        if not balls:
            order.append(np.sort(rows))
        for ball in balls:
            self.children[node].append(self._add(points, ball, order, start))
            start += len(ball)
        return node

    @staticmethod
    def _cover(points: np.ndarray, rows: np.ndarray, radius: float) -> list[np.ndarray]:
        balls, left = [], rows
        while len(left):
            near = np.linalg.norm(points[left] - points[left[0]], axis=1) <= radius
            balls.append(left[near])
            left = left[~near]
            if len(balls) > 8 + len(rows) // LEAF:
                return []
        return balls


def search(queries: CoverTree, data: CoverTree, best: Best) -> None:
    """Improve ``best`` with every row of ``data``, skipping pairs of nodes that cannot help.

    By the two covering radii no inner product of a pair exceeds a bound; if that is below
    the worst k-th score among the node's queries, the pair is done.
    """
    pairs = [(0, 0)]
    while pairs:
        q, d = pairs.pop()
        (q0, q1), (d0, d1) = queries.spans[q], data.spans[d]
        a, b, ra, rb = queries.centres[q], data.centres[d], queries.radii[q], data.radii[d]
        bound = a @ b + ra * np.linalg.norm(b) + rb * np.linalg.norm(a) + ra * rb
        if bound * (1 + 1e-9 * np.sign(bound)) < best.scores[q0:q1, -1].min():
            continue
        split_query = queries.children[q] and (ra >= rb or not data.children[d])
        if split_query:
            pairs += [(c, d) for c in queries.children[q]]
        elif data.children[d]:
            nearest = sorted(data.children[d], key=lambda c: a @ data.centres[c])
            pairs += [(q, c) for c in nearest]
        else:
            scores = queries.points[q0:q1] @ data.points[d0:d1].T
            scores[queries.ids[q0:q1, None] == data.ids[None, d0:d1]] = -np.inf
            best.offer(np.arange(q0, q1), scores, data.ids[d0:d1])


def _plant(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("id")
    tree = CoverTree(group["id"].to_numpy(), np.array(group["vector"].tolist(), dtype=np.float64))
    return pd.DataFrame({"block": [group["block"].iloc[0]], "tree": [pickle.dumps(tree)]})


def nearest_exact(table: DataFrame, is_query: str, key: str = "vec_id", vector: str = "embedding", *, k: int = 20,
                  steps: int = 64, block_rows: int = 4096, group_rows: int = 512) -> DataFrame:
    """Return each query's ``k`` highest scores: query_id, rank, vec_id, score (long).

    Components become ``floor(steps * x)``; the score is the integer inner product, exact below
    2**53.  ``is_query`` is a condition on ``id``; all other rows are candidates.  Ties go
    to the smaller id, fewer candidates give fewer rows, and ``usable`` says which rows take part.

    Rows are hashed into blocks of bounded size, each with a tree built once.  A task holds
    one group of queries and reads all data trees one after the other, so its k-th scores,
    and with them the pruning, carry over from block to block.
    """
    rows = usable(table, key, vector).withColumn("vector", F.transform(
        "vector", lambda x: F.floor(steps * x).cast("double")))
    wanted = rows.where(is_query)
    count, asked = rows.count(), wanted.count()
    blocks, groups = -(-count // block_rows) or 1, -(-asked // group_rows) or 1
    shape = "block int, tree binary"
    trees = rows.withColumn("block", block_of("id", blocks)).groupBy("block").applyInPandas(_plant, shape)
    heads = wanted.withColumn("block", block_of("id", groups)).groupBy("block").applyInPandas(_plant, shape)
    work = heads.selectExpr("block as `group`", "-1 as block", "tree").union(
        trees.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "block", "tree"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries = best = None
        for batch in batches:
            for block, tree in zip(batch["block"], batch["tree"], strict=True):
                if block >= 0 and queries is not None:
                    search(queries, pickle.loads(tree), best)
                elif block < 0:
                    if queries is not None:
                        yield pd.DataFrame(best.rows(queries.ids))
                    queries = pickle.loads(tree)
                    best = Best(len(queries.ids), k)
        if queries is not None:
            yield pd.DataFrame(best.rows(queries.ids))

    return (work.repartition(groups, "group").sortWithinPartitions("group", "block")
            .mapInPandas(run, "query_id long, rank int, vec_id long, score double")
            .withColumn("score", F.col("score").cast("long")))
