"""Train, validate, save, load and batch-score the churn classifier.

A trained model is saved under the store's ``models`` folder and then recorded in
the ``model_registry`` table; the registry's committed version names the current
model, so a model whose save stopped half way is never picked up for scoring.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import evaluation as ev
from churnkit.operators import sampling as sm
from churnkit.operators.model import churn_predictions, churn_probability, fit_churn_model, rows_to_fit
from churnkit.params import CHURN_THRESHOLD, MODEL_FEATURES, SCORE_PERIOD, Period
from churnkit.plans.feature_jobs import clean_scoring_matrix, clean_training_matrix
from churnkit.plans.loading import open_store
from churnkit.plans.matrix import matrix_feature_names
from churnkit.sources.delimited import write_delimited

REGISTRY_SCHEMA = "model_path string, trained_at timestamp, n_train bigint, n_holdout bigint, f1 double"
RESULT_SCHEMA = "n_train bigint, n_holdout bigint, tp bigint, fp bigint, fn bigint, f1 double"


def train_and_validate(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                       trees: int | None = None) -> tuple[PipelineModel, dict]:
    """Split, oversample the train rows on all 73 features, fit on the 65 model features, validate, save."""
    store = open_store(spark, tables_dir, store_root)
    clean = sm.holdout_split(clean_training_matrix(spark, tables_dir, store.root))
    names = matrix_feature_names()
    train = clean.filter(F.col("split") == "train").drop("split")
    holdout = clean.filter(F.col("split") == "holdout").drop("split")
    balanced = rows_to_fit(sm.smote_oversample(train, names), train.count())
    settings = {} if trees is None else {"trees": trees}
    model = fit_churn_model(balanced, MODEL_FEATURES, **settings)
    path = f"{store.root}/models/churn_gbt/{uuid.uuid4().hex}"
    model.write().save(path)
    predicted = churn_predictions(model, holdout, CHURN_THRESHOLD, keep=("user_id", "is_churned"))
    counts = ev.confusion_f1(predicted.withColumnRenamed("is_churned", "label")).first()
    result = {
        "n_train": balanced.count(), "n_holdout": holdout.count(),
        "tp": counts["tp"], "fp": counts["fp"], "fn": counts["fn"], "f1": counts["f1"],
    }
    registry = spark.createDataFrame(
        [(path, dt.datetime.now(), result["n_train"], result["n_holdout"], result["f1"])], REGISTRY_SCHEMA)
    previous = store.read("model_registry", REGISTRY_SCHEMA) if store.exists("model_registry") else None
    store.replace("model_registry", registry if previous is None else previous.unionByName(registry),
                  REGISTRY_SCHEMA)
    return model, result


def train_churn_model(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Train and save the classifier; one row of hold-out counts and F1 at the churn threshold."""
    _, result = train_and_validate(spark, tables_dir, store_root)
    return spark.createDataFrame([tuple(result[k] for k in ("n_train", "n_holdout", "tp", "fp", "fn", "f1"))],
                                 RESULT_SCHEMA)


def current_model(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                  session: SparkSession | None = None) -> PipelineModel:
    """The latest registered model, training one first if none is registered."""
    store = open_store(spark, tables_dir, store_root)
    if not store.exists("model_registry"):
        train_and_validate(spark, tables_dir, store.root)
    latest = store.read("model_registry", REGISTRY_SCHEMA).orderBy(F.col("trained_at").desc()).first()
    reader = PipelineModel.read()
    if session is not None:
        reader = reader.session(session)
    return reader.load(latest["model_path"])


def model_probabilities(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                        period: Period = SCORE_PERIOD) -> DataFrame:
    """Churn probability of every scoring row under the saved model."""
    model = current_model(spark, tables_dir, store_root)
    return churn_probability(model, clean_scoring_matrix(spark, tables_dir, store_root, period))


def batch_score_churn(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                      output_dir: str | None = None, period: Period = SCORE_PERIOD,
                      threshold: float = CHURN_THRESHOLD) -> DataFrame:
    """Score the scoring month with the saved model; write ``user_id;prediction`` lines without header."""
    store = open_store(spark, tables_dir, store_root)
    model = current_model(spark, tables_dir, store.root)
    predicted = churn_predictions(model, clean_scoring_matrix(spark, tables_dir, store.root, period), threshold)
    out = output_dir or f"{store.root}/predictions/{uuid.uuid4().hex}"
    write_delimited(predicted.select("user_id", "prediction"), out, header=False)
    return spark.read.schema("user_id string, prediction int").option("sep", ";").csv(out)


def model_save_reload(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Probabilities from the model as fitted and after saving and loading it in a new session."""
    model, _ = train_and_validate(spark, tables_dir, store_root)
    rows = clean_scoring_matrix(spark, tables_dir, store_root)
    before = churn_probability(model, rows, keep=("user_id", *MODEL_FEATURES)).withColumnRenamed(
        "probability", "probability_before")
    reloaded = current_model(spark, tables_dir, store_root, session=spark.newSession())
    after = churn_probability(reloaded, before, keep=("user_id", "probability_before"))
    return after.select("user_id", "probability_before", F.col("probability").alias("probability_after"))


def train_then_score(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                     score_period: Period = SCORE_PERIOD) -> DataFrame:
    """Train on the training month, then score the scoring month; predictions are written."""
    store = open_store(spark, tables_dir, store_root)
    model, _ = train_and_validate(spark, tables_dir, store.root)
    predicted = churn_predictions(model, clean_scoring_matrix(spark, tables_dir, store.root, score_period))
    out = f"{store.root}/predictions/{uuid.uuid4().hex}"
    write_delimited(predicted.select("user_id", "prediction"), out, header=False)
    return predicted.select("user_id", "probability", "prediction")
