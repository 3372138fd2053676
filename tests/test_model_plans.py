import random
from churnkit.plans.matrix import build_matrix
from churnkit.sources.warehouse import Warehouse


def separable(spark, n=400, seed=11):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        label = 1 if i % 5 == 0 else 0
        rows.append((str(i), label, rng.random() + 2.0 * label, rng.random()))
    return spark.createDataFrame(rows, "user_id string, is_churned int, a double, b double")


def test_feature_plan_has_no_python_udf_or_cartesian(spark, sf001):
    plan = build_matrix(Warehouse(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_raw_scans_read_only_needed_columns(spark, sf001):
    plan = build_matrix(Warehouse(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    for line in plan.splitlines():
        if "FileScan parquet" in line and "client_sessions" in line:
            assert "device" not in line.split("ReadSchema:")[-1]
        if "FileScan parquet" in line and "complaints" in line:
            assert "comment" not in line.split("ReadSchema:")[-1]


def test_stored_matrices_are_never_taken_over(spark, sf0001, scratch):
    from churnkit.plans import feature_jobs

    first = feature_jobs.scoring_feature_matrix(spark, sf0001, store_root=scratch)
    wrong = f"{scratch}/features/raw_score/attempt=0"
    spark.createDataFrame([("wrong",)], "user_id string").write.text(wrong)
    again = feature_jobs.scoring_feature_matrix(spark, sf0001, store_root=scratch)
    assert sorted(r["user_id"] for r in again.collect()) == sorted(r["user_id"] for r in first.collect())
    assert set(again.inputFiles()).isdisjoint(first.inputFiles())


def test_events_of_other_players_are_dropped_before_any_shuffle(spark, sf0001):
    """Also where Spark, by its own estimate, would send no table to all executors."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = build_matrix(Warehouse(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    joins = [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "LeftSemi" in line]
    assert len(joins) == 8  # one for each daily table; matches shared with reported players are read twice
