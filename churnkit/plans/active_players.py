"""Churn predictions for the players who are active now, from what is known today."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.columns import midnight
from churnkit.functions.quantiles import exact_medians
from churnkit.operators import cleaning as cl
from churnkit.operators.cohort import daily_max_level, game_accounts, spend_to_anchor
from churnkit.operators.model import churn_predictions, churn_probability
from churnkit.params import CHURN_THRESHOLD, MODEL_FEATURES, Period
from churnkit.plans.loading import open_store
from churnkit.plans.matrix import build_matrix, matrix_feature_names
from churnkit.plans.validation import model_and_holdout, side_by_side
from churnkit.session import ensure_checkpoint_dir
from churnkit.sources.delimited import write_delimited
from churnkit.sources.warehouse import Warehouse

ACTIVE_DAYS = 30
TODAY = dt.date(2019, 10, 1)

#: The column that dates the rows of each raw table.
DATED_BY = {
    "level_snapshots": "snap_dt", "payment_txns": "log_dt", "client_sessions": "login_ts", "match_players": "start_ts",
    "complaints": "created_ts", "ping_samples": "measured_ts", "shop_purchases": "purchase_ts", "personal_records": "created",
}


class WarehouseAsOf(Warehouse):
    """The raw tables as they stood when ``day`` began: no later rows, and no later times in the accounts."""

    def __init__(self, spark: SparkSession, root: str, day: dt.date, paths: dict[str, str] | None = None):
        super().__init__(spark, root, paths)
        self.day = day

    def table(self, name: str) -> DataFrame:
        rows = super().table(name)
        if name in DATED_BY:
            return rows.where(F.col(DATED_BY[name]) < (F.lit(self.day) if DATED_BY[name].endswith("_dt") else midnight(self.day)))
        return rows.select(*[F.when(F.col(c) < midnight(self.day), F.col(c)).alias(c) if kind == "timestamp_ntz" else c
                             for c, kind in rows.dtypes])


def active_players(tables: WarehouseAsOf, days: int = ACTIVE_DAYS) -> DataFrame:
    """Players of the game who logged in within the last ``days``: user_id, login_last_dt, level and donate_total.

    The level is null without a snapshot of the last login's day; without payments the spend is 0.
    """
    period = Period(tables.day - dt.timedelta(days=days), tables.day)
    logins = tables.client_sessions().where(F.col("login_ts") >= midnight(period.start))
    last = logins.groupBy("user_id").agg(F.to_date(F.max("login_ts")).alias("login_last_dt"))
    players = last.join(game_accounts(tables.accounts()), "user_id", "left_semi")
    levels = daily_max_level(tables.level_snapshots(), period).withColumnRenamed("snap_dt", "login_last_dt")
    spend = spend_to_anchor(players, tables.payment_txns(), period, payers_only=False)
    return players.join(levels, ["user_id", "login_last_dt"], "left").join(spend, "user_id").select(
        "user_id", "login_last_dt", "level", "donate_total")


def active_matrix(tables: WarehouseAsOf, days: int = ACTIVE_DAYS) -> DataFrame:
    """The wide feature matrix of the active players, with login_last_dt."""
    ensure_checkpoint_dir(tables.spark)
    players = active_players(tables, days).checkpoint()
    period = Period(tables.day - dt.timedelta(days=days), tables.day)
    matrix = build_matrix(tables, period, sample=players, label=False, as_of=tables.day)
    return matrix.join(players.select("user_id", "login_last_dt"), "user_id")


def clean_active_players(spark: SparkSession, tables_dir: str, day: dt.date = TODAY) -> DataFrame:
    """The cleaned features of every active player as of ``day``, with user_id and login_last_dt."""
    rows = active_matrix(WarehouseAsOf(spark, tables_dir, day)).checkpoint()
    return cl.clean_matrix(rows, cl.fit_cleaning(rows), matrix_feature_names(), keep=("user_id", "login_last_dt"))


def model_and_active_players(spark: SparkSession, tables_dir: str, day: dt.date, store_root: str) -> tuple[PipelineModel, DataFrame]:
    """A model trained on the loaded tables, and the rows to score.

    Both are made at once, since boosted trees are a long row of short jobs that leave cores idle.
    """
    ensure_checkpoint_dir(spark)
    return tuple(side_by_side(spark, lambda make: make(), [
        lambda: model_and_holdout(spark, tables_dir, store_root)[0], lambda: clean_active_players(spark, tables_dir, day)]))


def score_active_players(spark: SparkSession, tables_dir: str, day: dt.date = TODAY, store_root: str | None = None,
                         threshold: float = CHURN_THRESHOLD) -> DataFrame:
    """Churn probability and prediction of every active player, by a model trained on the loaded churn tables.

    Predictions are also written as ``user_id;prediction`` lines.
    """
    store = open_store(spark, tables_dir, store_root)
    model, rows = model_and_active_players(spark, tables_dir, day, store.root)
    scored = churn_predictions(model, rows, threshold, keep=("user_id", "login_last_dt"))
    scored = scored.withColumn("user_id", F.col("user_id").cast("string")).checkpoint()
    write_delimited(scored.select("user_id", "prediction"), f"{store.root}/predictions/active/{uuid.uuid4().hex}", header=False)
    return scored.select("user_id", "login_last_dt", "probability", "prediction")


def feature_effects(model: PipelineModel, rows: DataFrame, typical: dict[str, float], most: int = 3) -> DataFrame:
    """The ``most`` features that raise each row's churn probability above that of a typical value.

    A feature's effect is the row's probability less the one with only that feature set to its
    value in ``typical``.  Returns user_id, probability, rank (from 1; ties in the order of
    ``typical``), feature, value, typical_value and effect.  Rows with one user_id stay apart.
    """
    names = list(typical)
    rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    # Variant -1 is the row as it is; variant k has a typical value in feature k.  Where it has that already, both are scored as one.
    typically = [F.col(name).eqNullSafe(F.lit(typical[name])) for name in names]
    numbers = F.array_compact(F.array(F.lit(-1), *[F.when(~same, F.lit(k)) for k, same in enumerate(typically)]))
    unchanged = F.slice(F.array_compact(F.array(*[F.when(same, F.lit(k)) for k, same in enumerate(typically)])), 1, most)
    variants = rows.select("*", F.explode(numbers).alias("variant"))
    changed = [F.when(F.col("variant") == k, F.lit(typical[name])).otherwise(F.col(name)).alias(name) for k, name in enumerate(names)]
    scored = churn_probability(model, variants.select("row", "variant", *changed), keep=("row", "variant"))
    own = F.when(F.col("variant") == -1, F.col("probability"))
    others = F.when(F.col("variant") >= 0, F.struct((-F.col("probability")).alias("raised"), (-F.col("variant")).alias("order")))
    found = scored.groupBy("row").agg(F.max(own).alias("probability"), F.collect_list(others).alias("changed"))
    features = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value"), F.lit(typical[name]).alias("typical_value"))
                         for name in names])
    same = F.transform("unchanged", lambda k: F.struct((-F.col("probability")).alias("raised"), (-k).alias("order")))
    best = F.slice(F.sort_array(F.concat("changed", same), False), 1, most)
    ranked = (found.join(rows.select("row", "user_id", features.alias("features"), unchanged.alias("unchanged")), "row")
              .select("user_id", "probability", "features", F.posexplode(best).alias("at", "one")))
    return ranked.select(
        F.col("user_id").cast("string").alias("user_id"), "probability", (F.col("at") + 1).alias("rank"),
        F.expr("inline(array(features[-one.order]))"), (F.col("probability") + F.col("one.raised")).alias("effect"))


def explain_churn_scores(spark: SparkSession, tables_dir: str, day: dt.date = TODAY, store_root: str | None = None) -> DataFrame:
    """Why each active player is at risk: the three features that raise the player's churn probability most.

    They are compared with the median of each feature over all active players.
    """
    store = open_store(spark, tables_dir, store_root)
    model, players = model_and_active_players(spark, tables_dir, day, store.root)
    rows = players.select("user_id", *MODEL_FEATURES).checkpoint()
    return feature_effects(model, rows, exact_medians(rows, {name: F.col(name) for name in MODEL_FEATURES}))
