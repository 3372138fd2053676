import math

import pytest
from pyspark.sql import functions as F

from churnkit.params import CHURN_THRESHOLD, MODEL_FEATURES
from churnkit.plans import feature_jobs as fj
from churnkit.plans import model_jobs as mj
from churnkit.plans import monitoring as mo

from conftest import scale_dir


@pytest.fixture(scope="module")
def sf01():
    return scale_dir("sf0.1")


def test_train_then_score_end_to_end(spark, sf01, scratch):
    result = mj.train_churn_model(spark, sf01, store_root=scratch).first()
    balance = {(r["split"], r["is_churned"]): r for r in fj.class_balance(spark, sf01, scratch).collect()}
    train_rows = balance[("train", 0)]["rows"] + balance[("train", 1)]["rows"]
    assert result["n_train"] == train_rows + balance[("train", 0)]["synthetic_needed"]
    assert result["n_holdout"] == sum(r["rows"] for (split, _), r in balance.items() if split == "holdout")
    tp, fp, fn = result["tp"], result["fp"], result["fn"]
    assert math.isclose(result["f1"], 2 * tp / (2 * tp + fp + fn) if (2 * tp + fp + fn) else 0.0)

    scoring = fj.scoring_input_table(spark, sf01, scratch)
    predictions = mj.batch_score_churn(spark, sf01, store_root=scratch)
    probabilities = mj.model_probabilities(spark, sf01, store_root=scratch)
    assert predictions.count() == scoring.count() == probabilities.count()
    assert probabilities.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    expected = sorted((r["user_id"], int(r["probability"] > CHURN_THRESHOLD)) for r in probabilities.collect())
    assert sorted((r["user_id"], r["prediction"]) for r in predictions.collect()) == expected

    importance = mo.model_feature_importance(spark, sf01, scratch).collect()
    assert [r["feature"] for r in sorted(importance, key=lambda r: r["position"])] == list(MODEL_FEATURES)
    assert math.isclose(sum(r["importance"] for r in importance), 1.0, rel_tol=1e-6)


def test_saved_model_scores_identically_after_reload(spark, sf01, scratch):
    rows = mj.model_save_reload(spark, sf01, store_root=scratch)
    assert rows.filter(F.col("probability_before") != F.col("probability_after")).count() == 0
    assert rows.count() == fj.scoring_input_table(spark, sf01, scratch).count()
