"""Vector searches against all inner products, with ties, repeats and unusable vectors."""

import numpy as np
import pytest

from ledgerloom.llm import exact_search, multi_index


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(6)
    points = np.round(rng.standard_normal((10, 8))[rng.integers(0, 10, 1500)] + rng.standard_normal((1500, 8)) / 4, 2)
    points[700:900] = points[700]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(2000, None), (2020, [None] * 8), (2040, [float("nan")] * 8), (2060, []), (None, [1.0] * 8), (2080, [1.0]), (5, rows[5][1])]
    return points, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def _best(points, queries, k):
    scores = points[queries] @ points.T
    scores[np.arange(len(queries)), queries] = -np.inf
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]


def test_exact_search(vectors):
    points, table = vectors
    got = exact_search.nearest_exact(table, "id % 20 = 0", k=7, block_rows=400, group_rows=30).collect()
    found = np.array([r.vec_id for r in sorted(got, key=lambda r: (r.query_id, r["rank"]))]).reshape(-1, 7)
    assert (found == _best(np.floor(64 * points), np.arange(0, 1500, 20), 7)).all()
    assert exact_search.nearest_exact(table.limit(0), "id % 20 = 0").count() == 0


def test_index_recall(vectors):
    points, table = vectors
    got = multi_index.nearest_approximate(table, "id % 20 = 0", k=10, centres=8, block_rows=300)
    found = {}
    for r in got.collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
        assert r.score == pytest.approx(points[r.query_id] @ points[r.vec_id])
    best = _best(points, np.arange(0, 1500, 20), 10)
    assert np.mean([len(found[20 * i] & set(b)) / 10 for i, b in enumerate(best)]) >= 0.9
    assert all(len(f) == 10 for f in found.values())
    few = multi_index.nearest_approximate(table.where("vec_id < 5"), "id % 20 = 0", k=10)
    assert few.count() == 4 and multi_index.nearest_approximate(table.limit(0), "true").count() == 0
