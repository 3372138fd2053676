import random
import statistics

import pytest
from pyspark.sql import functions as F

from churnkit.functions.quantiles import approx_medians, exact_medians
from churnkit.operators import cleaning as cl
from churnkit.operators.scaling import fit_standardizer


def matrix(spark, ages, genders, gaps=None, pings=None):
    n = len(ages)
    gaps = gaps or [0] * n
    pings = pings or [[10.0] * 5 for _ in range(n)]
    rows = [(str(i), 0, ages[i], genders[i], gaps[i], *pings[i]) for i in range(n)]
    schema = "user_id string, is_churned int, age int, gender string, days_between_fl_df int, " + ", ".join(
        f"avg_min_ping_{i} double" for i in range(1, 6))
    return spark.createDataFrame(rows, schema)


def by_id(df, expr):
    rows = df.select(F.col("user_id").cast("int").alias("i"), expr.alias("v")).collect()
    return [r["v"] for r in sorted(rows, key=lambda r: r["i"])]


def test_age_repair_golden(spark):
    df = matrix(spark, [None, 5, 20, 25, 90], ["M"] * 5)
    stats = cl.fit_cleaning(df)
    assert stats.age_median == 22.5 and stats.age_fill_outlier == 22.0
    assert by_id(df, cl.repair_age(stats)) == [22.5, 22.0, 20.0, 25.0, 22.0]
    df2 = matrix(spark, [6, 7, 30, 80, 81], ["M"] * 5)
    stats2 = cl.fit_cleaning(df2)
    assert by_id(df2, cl.repair_age(stats2)) == [30.0, 7.0, 30.0, 80.0, 30.0]


def test_gender_repair_golden(spark):
    df = matrix(spark, [30] * 5, ["M", "F", None, "X", None])
    stats = cl.fit_cleaning(df)
    assert stats.gender_mode == "F"
    assert by_id(df, cl.repair_gender(stats)) == [1.0, 0.0, 0.0, 0.0, 0.0]
    df2 = matrix(spark, [30] * 5, ["X", "X", "M", None, "F"])
    stats2 = cl.fit_cleaning(df2)
    assert stats2.gender_mode == "X"
    assert by_id(df2, cl.repair_gender(stats2)) == [0.0, 0.0, 1.0, 0.0, 0.0]


def test_gap_and_ping_repair_golden(spark):
    pings = [[10.0, -1.0, 0.0, 0.0, 0.0], [-1.0, None, 0.0, 0.0, 0.0], [None, None, 0.0, 0.0, 0.0],
             [30.0, -5.0, 0.0, 0.0, 0.0],
             [0.0, None, 0.0, 0.0, 0.0]]
    df = matrix(spark, [30] * 5, ["M"] * 5, gaps=[-1, 0, 5, None, -3], pings=pings)
    stats = cl.fit_cleaning(df)
    assert stats.ping_medians[0] == 10.0 and stats.ping_medians[1] is None
    assert by_id(df, cl.clamp_gap(F.col("days_between_fl_df"))) == [0.0, 0.0, 5.0, 0.0, 0.0]
    assert by_id(df, cl.repair_ping(stats, 1)) == [10.0, 10.0, 10.0, 30.0, 0.0]
    assert by_id(df, cl.repair_ping(stats, 2)) == [0.0] * 5


def test_exact_median_matches_python(spark):
    rng = random.Random(7)
    values = [rng.choice([rng.random() * 100, 0.0, 42.0]) for _ in range(5001)] + [None] * 20
    df = spark.createDataFrame([(v, v if v is None else -v) for v in values], "a double, b double")
    got = exact_medians(df, {"a": F.col("a"), "b": F.col("b"), "none": F.lit(None).cast("double")}, accuracy=100)
    clean = [v for v in values if v is not None]
    assert got["a"] == statistics.median(clean)
    assert got["b"] == statistics.median([-v for v in clean])
    assert got["none"] is None
    even = exact_medians(spark.createDataFrame([(1.0,), (2.0,), (4.0,), (5.0,)], "a double"), {"a": F.col("a")})
    assert even["a"] == 3.0


@pytest.mark.parametrize("values", [
    [1.0] * 500 + [2.0] * 500, [1.0] * 501 + [2.0] * 500, [k % 7 + k / 1000 for k in range(5000)],
    [float("-inf"), -0.0, 0.0, float("inf")], [3.5], [2.0**k for k in range(-600, 600)],
])
def test_exact_median_narrows_coarse_sketches(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "a double").repartition(5)
    assert exact_medians(rows, {"a": F.col("a")}, accuracy=5)["a"] == statistics.median(values)


def test_approx_median_rank_within_tolerance(spark):
    values = list(range(10000))
    df = spark.createDataFrame([(float(v),) for v in values], "a double")
    got = approx_medians(df, {"a": F.col("a")}, accuracy=10000)["a"]
    assert abs(got - 4999.5) <= 0.001 * len(values)


def test_clean_matrix_has_no_nulls(spark):
    df = matrix(spark, [None, 200, 30], [None, "U", "M"], gaps=[None, -1, 4],
                pings=[[None] * 5, [-1.0] * 5, [20.0] * 5])
    stats = cl.fit_cleaning(df)
    names = ["age", "gender", "days_between_fl_df", *cl.ping_columns()]
    clean = cl.clean_matrix(df, stats, names)
    for row in clean.collect():
        assert all(row[n] is not None for n in names)


def test_standardizer_centres_and_scales(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0), ("b", 3.0, 5.0)], "user_id string, x double, c double")
    scaler = fit_standardizer(df, ["x", "c"])
    got = {r["user_id"]: (r["x"], r["c"]) for r in scaler.apply(df).collect()}
    assert got == {"a": (-1.0, 0.0), "b": (1.0, 0.0)}


def test_both_middle_values_come_from_one_sketch(spark, monkeypatch):
    sketch, asked = F.percentile_approx, []
    monkeypatch.setattr(F, "percentile_approx", lambda *of: asked.append(of) or sketch(*of))
    rows = spark.createDataFrame([(float(k), float(k * k)) for k in range(40)], "a double, b double")
    assert exact_medians(rows, {"a": F.col("a"), "b": F.col("b")}) == {"a": 19.5, "b": (19 * 19 + 20 * 20) / 2}
    assert len(asked) == 2
