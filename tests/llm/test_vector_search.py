"""Vector search against all scores, on vectors made up for the tests."""

import numpy as np
import pytest
from churnkit.llm import vector_search as vs
from pyspark.sql import functions as F

VECTORS = "vec_id long, embedding array<float>, rank string"


def plain_top(vectors, k=5):
    whole = {key: np.floor(256 * np.array(v, dtype=np.float32).astype(float)) for key, v in vectors.items()}
    out = []
    for query in (key for key in whole if key % 50 == 0):
        scores = sorted((-int(whole[query] @ v), key) for key, v in whole.items() if key != query)[:k]
        out += [(query, rank, key, -score) for rank, (score, key) in enumerate(scores, 1)]
    return sorted(out)


def clustered(draw, n, dims):
    """Unit vectors around a few centres, a third of them equal."""
    rows = draw.normal(size=(n, dims)) * 0.05 + draw.normal(size=(8, dims))[draw.integers(0, 8, n)]
    rows[draw.random(n) < 0.35] = rows[0]
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@pytest.mark.parametrize("size", [1, 40])  # of numbers: 40 needs more than two bytes
def test_results_equal_all_scores(spark, monkeypatch, size):
    monkeypatch.setattr(vs, "SAMPLE", 300)
    monkeypatch.setattr(vs, "FEWEST", 500)
    monkeypatch.setattr(vs, "GROUP_BYTES", 16 * 2 * 40)  # several groups of queries
    good = dict(enumerate((clustered(np.random.default_rng(4), 3000, 16) * size ** 2).tolist()))
    bad = [(3000, None), (3050, [1.0, None]), (3100, [float("nan")] * 16), (3150, [float("inf")] * 16), (None, [1.0] * 16)]
    frame = spark.createDataFrame([(key, v, "x") for key, v in [*good.items(), *bad]], VECTORS).repartition(6)
    found = vs.top_inner_products(frame, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, found)) == plain_top(good)


def test_node_pairs_are_left_out():
    """In tight clusters most pairs of nodes are never scored."""
    draw = np.random.default_rng(5)
    data = np.floor(256 * clustered(draw, 20_000, 8))
    scored = 0

    class Counting(np.ndarray):
        def __matmul__(self, other):
            nonlocal scored
            scored += self.shape[0] * other.shape[-1] if self.ndim == 2 else 0
            return np.asarray(self) @ np.asarray(other)

    queries = data[::50].view(Counting)
    vs.dual_search(queries, np.arange(0, 20_000, 50), data, np.arange(20_000), 5, np.full(400, -np.inf))
    assert scored < 400 * 20_000 / 3


def test_few_vectors(spark):
    none = spark.createDataFrame([], VECTORS)
    assert vs.top_inner_products(none, F.col("vec_id") % 50 == 0).count() == 0
    some = spark.createDataFrame([(0, [1.0, 1.0], ""), (1, [1.0], ""), (2, [], "")], VECTORS)
    found = vs.top_inner_products(some, F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 65536), (0, 2, 2, 0)]
