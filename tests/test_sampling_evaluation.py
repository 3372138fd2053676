import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F
from churnkit.operators import sampling as sm


def points_frame(spark, vectors, keys=None):
    keys = keys or [str(i) for i in range(len(vectors))]
    rows = [(i, keys[i], [float(x) for x in v]) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "point_id bigint, user_id string, vec array<double>")


def brute_force(vectors, keys, k):
    out = {}
    for i, x in enumerate(vectors):
        cands = []
        for j, y in enumerate(vectors):
            if i != j:
                d = math.sqrt(sum((a - b) ** 2 for a, b in zip(x, y)))
                cands.append((d, keys[j], [float(v) for v in y], j))
        cands.sort(key=lambda c: (c[0], c[1], c[2]))
        out[i] = [(c[3], c[0]) for c in cands[:k]]
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_neighbours_match_brute_force(spark, seed):
    rng = random.Random(seed)
    vectors = [[rng.choice([0.0, 1.0, rng.random() * 1000]), rng.random() * 5, rng.choice([0.0, 3.0])]
               for _ in range(60)]
    vectors += [vectors[0], vectors[0]]
    keys = [str(rng.randint(1, 40)) for _ in vectors]
    got = sm.nearest_neighbours(points_frame(spark, vectors, keys), k=5).collect()
    want = brute_force(vectors, keys, 5)
    per_point = {}
    for r in got:
        per_point.setdefault(r["point_id"], []).append((r["rank"], r["neighbour_key"], r["distance"]))
    assert set(per_point) == set(want)
    for i, neighbours in want.items():
        mine = sorted(per_point[i])
        assert [m[0] for m in mine] == list(range(1, 6))
        assert [m[1] for m in mine] == [keys[j] for j, _ in neighbours]
        assert all(abs(m[2] - d) < 1e-9 for m, (_, d) in zip(mine, neighbours))


def test_neighbours_with_many_identical_points(spark):
    rng = random.Random(9)
    vectors = [[0.0, 0.0]] * 30 + [[1.0, 0.0]] * 3 + [[rng.random() * 5, rng.random()] for _ in range(15)]
    keys = [str(rng.randint(1, 20)) for _ in vectors]
    got = sm.nearest_neighbours(points_frame(spark, vectors, keys), k=5).collect()
    want = brute_force(vectors, keys, 5)
    per_point = {}
    for r in got:
        per_point.setdefault(r["point_id"], []).append((r["rank"], r["neighbour_key"], r["distance"]))
    assert set(per_point) == set(want)
    for i, neighbours in want.items():
        mine = sorted(per_point[i])
        assert [m[1] for m in mine] == [keys[j] for j, _ in neighbours]
        assert all(abs(m[2] - d) < 1e-9 for m, (_, d) in zip(mine, neighbours))


def test_fewer_points_than_neighbours(spark):
    got = sm.nearest_neighbours(points_frame(spark, [[0.0], [1.0], [3.0]]), k=5).collect()
    assert len(got) == 6


def test_holdout_split_is_key_hash(spark):
    df = spark.createDataFrame([(str(1000 + i), i % 2) for i in range(400)], "user_id string, is_churned int")
    got = {r["user_id"]: r["split"] for r in sm.holdout_split(df.repartition(7)).collect()}
    for uid, split in got.items():
        u = int(hashlib.md5(f"42:split:{uid}".encode()).hexdigest()[:8], 16) / 2 ** 32
        assert split == ("holdout" if u < 0.25 else "train")


def test_smote_golden(spark):
    rng = random.Random(3)
    rows = [(f"r{i}", 0, rng.random() * 10, rng.random()) for i in range(200)]
    rows += [(f"c{i}", 1, 20 + rng.random() * 10, 1 + rng.random()) for i in range(10)]
    train = spark.createDataFrame(rows, "user_id string, is_churned int, a double, b double")
    out = sm.smote_oversample(train, ["a", "b"])
    assert out.count() == 230
    synthetic = out.filter(F.col("is_synthetic")).collect()
    assert len(synthetic) == 20
    assert all(r["user_id"] is None and r["is_churned"] == 1 for r in synthetic)
    minority = [(r[2], r[3]) for r in rows if r[1] == 1]
    for r in synthetic:
        assert any(_on_segment((r["a"], r["b"]), x, y) for x in minority for y in minority if x != y)
    again = sm.smote_oversample(train.repartition(5), ["a", "b"]).filter(F.col("is_synthetic"))
    assert sorted((r["a"], r["b"]) for r in again.collect()) == sorted((r["a"], r["b"]) for r in synthetic)


def _on_segment(p, x, y, eps=1e-9):
    dx, dy = y[0] - x[0], y[1] - x[1]
    t = ((p[0] - x[0]) * dx + (p[1] - x[1]) * dy) / (dx * dx + dy * dy)
    return -eps <= t <= 1 + eps and abs(x[0] + t * dx - p[0]) < 1e-7 and abs(x[1] + t * dy - p[1]) < 1e-7


def test_smote_needs_six_minority_rows(spark):
    rows = [(f"r{i}", 0, float(i)) for i in range(100)] + [(f"c{i}", 1, float(i)) for i in range(5)]
    train = spark.createDataFrame(rows, "user_id string, is_churned int, a double")
    with pytest.raises(ValueError):
        sm.smote_oversample(train, ["a"])


def test_class_balance_counts(spark):
    df = spark.createDataFrame([("train", 0)] * 100 + [("train", 1)] * 4 + [("holdout", 0)] * 9,
                               "split string, is_churned int")
    got = {(r["split"], r["is_churned"]): (r["rows"], r["synthetic_needed"]) for r in sm.class_balance(df).collect()}
    assert got == {("train", 0): (100, 11), ("train", 1): (4, 11), ("holdout", 0): (9, None)}


def test_approx_neighbours_are_real_and_ranked(spark):
    rng = random.Random(4)
    vectors = [[rng.gauss(c, 0.1), rng.gauss(c, 0.1)] for c in (0.0, 5.0, 10.0) for _ in range(20)]
    keys = [str(i) for i in range(len(vectors))]
    got = sm.approx_nearest_neighbours(points_frame(spark, vectors, keys), k=5).collect()
    per_point = {}
    for r in got:
        per_point.setdefault(r["point_id"], []).append(r)
    assert per_point
    exact = brute_force(vectors, keys, 5)
    hits = total = 0
    for i, rows in per_point.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 5
        for r in rows:
            j = r["neighbour_point"]
            assert j != i
            assert abs(r["distance"] - math.dist(vectors[i], vectors[j])) < 1e-9
        hits += len({r["neighbour_point"] for r in rows} & {j for j, _ in exact[i]})
        total += 5
    assert hits / total > 0.5
