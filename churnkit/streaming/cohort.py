"""The labelled cohort kept current while logins arrive.

The stream keeps each player's latest login, so replayed and late sessions change nothing
that they shouldn't.  When it moves, the player is labelled anew by the batch rules.  A player
who came back after all has no label then: the changelog stores a row without one, which
withdraws the label given before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators.cohort import cohort_labels, game_accounts
from churnkit.params import TRAIN_PERIOD, Period
from churnkit.streaming.rollups import read_stream
from churnkit.streaming.sinks import ChangelogSink

LABEL_SCHEMA = "user_id string, is_churned int, login_last_dt date"


def label_changes(last_logins: DataFrame, accounts: DataFrame, period: Period = TRAIN_PERIOD) -> DataFrame:
    """One row for each player of the game in ``last_logins`` (user_id, login_last_ts); no label means withdrawn."""
    players = game_accounts(accounts).dropDuplicates(["user_id"]).drop("login_last_ts").join(last_logins, "user_id")
    labels = cohort_labels(players, period)
    return players.select("user_id").join(labels, "user_id", "left").select(
        F.col("user_id").cast("string").alias("user_id"), "is_churned", "login_last_dt")


def run_cohort_stream(spark: SparkSession, sessions_dir: str, accounts: DataFrame, state_dir: str, period: Period = TRAIN_PERIOD,
                      file_glob: str | None = None, max_files_per_trigger: int = 1) -> DataFrame:
    """Consume all sessions in ``sessions_dir`` and return the players labelled now.

    ``state_dir`` keeps the stream's progress and its changelog; another call with it resumes.
    """
    sessions = read_stream(spark, sessions_dir, "client_sessions", max_files_per_trigger, file_glob)
    sink = ChangelogSink(spark, f"{state_dir}/changes", LABEL_SCHEMA, keys=("user_id",))
    query = (
        sessions.groupBy("user_id").agg(F.max("login_ts").alias("login_last_ts"))
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: sink.write(label_changes(batch, accounts, period), batch_id))
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink.latest().where("is_churned IS NOT NULL")
