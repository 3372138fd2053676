"""Absences of players, kept current while logins arrive.

Two changelogs are kept: each player's login days, and for each login day the next one.  A
batch adds new days and stores the next day anew only for them and for the days just before
them.  A late login so splits, shortens or withdraws an absence, whatever order sessions take.
Whether a player who hasn't come back is absent depends on the latest login of all players, so
that is decided when the list is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.streaming.rollups import read_stream
from churnkit.streaming.sinks import ChangelogSink

ABSENT_DAYS = 30

PLAYER_ABSENCES_SQL = """
WITH days AS (SELECT DISTINCT user_id, login_ts::DATE AS left_dt FROM client_sessions),
gaps AS (
  SELECT user_id, left_dt, lead(left_dt) OVER (PARTITION BY user_id ORDER BY left_dt) AS returned_dt, max(left_dt) OVER () AS latest
  FROM days
)
SELECT user_id::VARCHAR, left_dt, returned_dt FROM gaps WHERE coalesce(returned_dt, latest) - left_dt > 30
"""


def changed_next_days(days: DataFrame, batch_id: int) -> DataFrame:
    """user_id, login_dt and next_dt of the days that came with the batch and of those just before them.

    ``days`` has user_id, login_dt and the ``_batch`` that brought each row; a day may be there more than once.
    """
    touched = days.where(F.col("_batch") == batch_id).select("user_id").distinct()
    own = days.join(touched, "user_id", "left_semi").groupBy("user_id", "login_dt").agg(F.min("_batch").alias("since"))
    by_day = Window.partitionBy("user_id").orderBy("login_dt")
    linked = own.select("user_id", "login_dt", "since", F.lead("login_dt").over(by_day).alias("next_dt"),
                        F.lead("since").over(by_day).alias("next_since"))
    new = (F.col("since") == batch_id) | F.coalesce(F.col("next_since") == batch_id, F.lit(False))
    return linked.where(new).select("user_id", "login_dt", "next_dt")


def absences(next_days: DataFrame, days: int = ABSENT_DAYS) -> DataFrame:
    """One row per absence of more than ``days``: user_id, left_dt and returned_dt (null: not back yet)."""
    latest = next_days.agg(F.max("login_dt").alias("latest"))  # one row
    gap = F.date_diff(F.coalesce("next_dt", "latest"), F.col("login_dt"))
    return (next_days.join(F.broadcast(latest)).where(gap > days)
            .select(F.col("user_id").cast("string").alias("user_id"), F.col("login_dt").alias("left_dt"), F.col("next_dt").alias("returned_dt")))


def run_absence_stream(spark: SparkSession, sessions_dir: str, state_dir: str, days: int = ABSENT_DAYS,
                       file_glob: str | None = None, max_files_per_trigger: int = 1) -> DataFrame:
    """Consume all sessions in ``sessions_dir`` and return the absences known now.

    ``state_dir`` keeps the stream's progress and its changelogs; another call with it resumes.
    """
    sessions = read_stream(spark, sessions_dir, "client_sessions", max_files_per_trigger, file_glob)
    login_days = ChangelogSink(spark, f"{state_dir}/login-days", "user_id bigint, login_dt date")
    next_days = ChangelogSink(spark, f"{state_dir}/next-days", "user_id bigint, login_dt date, next_dt date", keys=("user_id", "login_dt"))

    def keep(batch: DataFrame, batch_id: int) -> None:
        login_days.write(batch.distinct(), batch_id)
        next_days.write(changed_next_days(login_days.rows(), batch_id), batch_id)

    query = (
        sessions.select("user_id", F.to_date("login_ts").alias("login_dt")).writeStream
        .foreachBatch(keep)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return absences(next_days.latest(), days)
