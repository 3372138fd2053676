"""Checks a data team runs around the churn model: label balance by level, retention, feature drift, importances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators.cohort import game_accounts
from churnkit.operators.rollups import daily_payments
from churnkit.params import MODEL_FEATURES, SCORE_PERIOD, TRAIN_PERIOD, Period
from churnkit.plans.cohort_jobs import churn_sample, churn_sample_sql
from churnkit.plans.feature_jobs import clean_scoring_matrix, clean_training_matrix
from churnkit.plans.matrix import matrix_feature_names
from churnkit.sources.warehouse import Warehouse

LEVEL_BAND_WIDTH = 10


def churn_rate_by_level_band(spark: SparkSession, tables_dir: str, period: Period = TRAIN_PERIOD,
                             width: int = LEVEL_BAND_WIDTH) -> DataFrame:
    """Labelled players, churned players and churn rate per band of ``width`` levels (1-10, 11-20, ...)."""
    sample = churn_sample(spark, tables_dir, period)
    start = (F.floor((F.col("level") - 1) / width) * width + 1).cast("int")
    return (
        sample.groupBy(start.alias("level_from"))
        .agg(F.count(F.lit(1)).alias("players"), F.count_if(F.col("is_churned") == 1).alias("churned"))
        .select("level_from", (F.col("level_from") + (width - 1)).alias("level_to"), "players", "churned",
                (F.col("churned").cast("double") / F.col("players")).alias("churn_rate"))
    )


CHURN_RATE_BY_LEVEL_BAND_SQL = f"""
SELECT CAST(floor((level - 1) / 10) * 10 + 1 AS INTEGER) AS level_from,
       CAST(floor((level - 1) / 10) * 10 + 10 AS INTEGER) AS level_to,
       count(*) AS players, count(*) FILTER (WHERE is_churned = 1) AS churned,
       CAST(count(*) FILTER (WHERE is_churned = 1) AS DOUBLE) / count(*) AS churn_rate
FROM ({churn_sample_sql()})
GROUP BY 1, 2
"""


def retention_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of first login and each later month with logins at all: who was still active, who paid, and how much.

    A player counts once a month, however often they logged in or paid.  Months in which
    nobody of a cohort was active have a row, too.
    """
    tables = Warehouse(spark, tables_dir)
    players = game_accounts(tables.accounts()).where("login_first_ts IS NOT NULL").dropDuplicates(["user_id"]).select(
        "user_id", F.trunc("login_first_ts", "month").alias("cohort_month"))
    logins = tables.client_sessions().select("user_id", F.trunc("login_ts", "month").alias("month"))
    paid = daily_payments(tables.payment_txns()).groupBy("user_id", F.trunc("log_dt", "month").alias("month")).agg(
        F.sum(F.col("pay_amt").cast("decimal(38,10)")).alias("paid"))
    key = ["cohort_month", "month"]
    active = logins.distinct().join(players, "user_id").groupBy(*key).agg(F.count("*").alias("n_active"))
    payers = paid.join(players, "user_id").groupBy(*key).agg(F.count("*").alias("n_payers"), F.sum("paid").cast("double").alias("paid"))
    span = logins.agg(F.min("month").alias("first"), F.max("month").alias("last"))  # one row
    sizes = players.groupBy("cohort_month").agg(F.count("*").alias("n_players"))
    months = sizes.join(F.broadcast(span), F.col("cohort_month") <= F.col("last")).select(
        "cohort_month", "n_players", F.explode(F.sequence(F.greatest("cohort_month", "first"), "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))

    def filled(name: str, kind: str = "bigint"):
        return F.coalesce(name, F.lit(0)).cast(kind).alias(name)

    return months.join(active, key, "left").join(payers, key, "left").select(
        *key, "n_players", filled("n_active"), (F.coalesce("n_active", F.lit(0)) / F.col("n_players")).alias("retention"),
        filled("n_payers"), filled("paid", "double"))


RETENTION_BY_COHORT_SQL = """
WITH players AS (
  SELECT DISTINCT user_id, date_trunc('month', login_first_ts)::DATE AS cohort_month
  FROM accounts WHERE project_id = 1234 AND login_first_ts IS NOT NULL
), logins AS (SELECT DISTINCT user_id, date_trunc('month', login_ts)::DATE AS month FROM client_sessions),
months AS (SELECT DISTINCT month FROM logins),
payments AS (
  SELECT user_id, date_trunc('month', log_dt)::DATE AS month, sum(pay_amt::DECIMAL(38, 10)) AS paid
  FROM (SELECT DISTINCT txn_id, global_user_id AS user_id, log_dt, pay_amt FROM payment_txns WHERE project_id IN (10, 20, 30))
  WHERE log_dt >= DATE '2019-01-01' AND log_dt < DATE '2020-01-01' GROUP BY ALL
)
SELECT cohort_month, month, count(*) AS n_players, count(l.user_id) AS n_active, count(l.user_id) / count(*) AS retention,
       count(p.user_id) AS n_payers, coalesce(sum(p.paid), 0)::DOUBLE AS paid
FROM players JOIN months ON month >= cohort_month LEFT JOIN logins l USING (user_id, month) LEFT JOIN payments p USING (user_id, month)
GROUP BY ALL
"""


def feature_summary(df: DataFrame, names) -> DataFrame:
    """Mean and population deviation of each named feature, one row per feature (a long-form aggregate)."""
    entries = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value")) for n in names])
    return (
        df.select(F.explode(entries).alias("_e")).select("_e.feature", "_e.value")
        .groupBy("feature").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("deviation"))
    )


def feature_drift(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                  score_period: Period = SCORE_PERIOD) -> DataFrame:
    """Per cleaned feature: mean and deviation in the training month and in the scoring month, and the
    shift of the mean in training deviations (null for a constant training feature)."""
    names = matrix_feature_names()
    train = feature_summary(clean_training_matrix(spark, tables_dir, store_root, write=False), names)
    score = feature_summary(clean_scoring_matrix(spark, tables_dir, store_root, score_period), names)
    joined = train.select("feature", F.col("mean").alias("train_mean"), F.col("deviation").alias("train_deviation")) \
        .join(score.select("feature", F.col("mean").alias("score_mean"), F.col("deviation").alias("score_deviation")),
              "feature", "full")
    shift = F.when(F.col("train_deviation") > 0,
                   (F.col("score_mean") - F.col("train_mean")) / F.col("train_deviation"))
    return joined.select("feature", "train_mean", "train_deviation", "score_mean", "score_deviation",
                         shift.alias("mean_shift"))


def model_feature_importance(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Train a model and give its importance of each model feature, with its position in the model's feature list."""
    from churnkit.plans.model_jobs import train_and_validate

    model, _ = train_and_validate(spark, tables_dir, store_root)
    importances = model.stages[-1].featureImportances.toArray().tolist()
    rows = [(i + 1, name, float(importances[i])) for i, name in enumerate(MODEL_FEATURES)]
    return spark.createDataFrame(rows, "position int, feature string, importance double")
