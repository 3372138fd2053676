"""Static player profile: age and gender from the latest personal record, account day gaps and flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.columns import age_in_years, day_gap, flag, parse_yyyymmdd
from churnkit.operators.cohort import game_accounts
from churnkit.params import AS_OF, GAME_PROJECT

PROFILE_COLUMNS = (
    "age", "gender", "days_between_reg_fl", "days_between_fl_df", "has_return_date", "has_phone_number",
)


def latest_personal_record(records: DataFrame, players: DataFrame | None = None) -> DataFrame:
    """Each player's current record: the version(s) with the greatest ``created``; ties are all kept.

    ``players`` (a frame with ``user_id``) restricts the records first, with a semi-join,
    so only the cohort's records are ranked.  A player has few versions, so each
    ranking window is small.
    """
    rows = records
    if players is not None:
        rows = rows.join(players.select("user_id"), "user_id", "left_semi")
    latest = Window.partitionBy("user_id").orderBy(F.col("created").desc())
    return (
        rows.withColumn("_rank", F.rank().over(latest))
        .filter(F.col("_rank") == 1)
        .select("record_id", "user_id", "dob", "gender", "phone", "created")
    )


def birth_date_age(records: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Birth date parsed from ``yyyyMMdd`` text and age in whole 365-day years at ``as_of``."""
    birth = parse_yyyymmdd(F.col("dob"))
    return records.select(
        "record_id", "user_id", birth.alias("birth_date"), age_in_years(birth, as_of).alias("age")
    )


def account_day_gaps(accounts: DataFrame, project: int = GAME_PROJECT) -> DataFrame:
    """Days from registration to first login and from first login to first payment (-1 if unknown)."""
    return game_accounts(accounts, project).select(
        "user_id",
        day_gap(F.col("login_first_ts"), F.col("register_ts")).alias("days_between_reg_fl"),
        day_gap(F.col("donate_first_ts"), F.col("login_first_ts")).alias("days_between_fl_df"),
        flag(F.col("return_ts").isNotNull()).alias("has_return_date"),
    )


def profile_table(players: DataFrame, accounts: DataFrame, records: DataFrame,
                  as_of: dt.date = AS_OF, project: int = GAME_PROJECT) -> DataFrame:
    """One profile row per player and latest personal record (tied records give several rows).

    A player without records keeps one row with null age and gender.  Only an empty
    phone text counts as no phone; a null phone counts as having one.
    """
    keys = players.select("user_id")
    gaps = account_day_gaps(accounts, project).join(keys, "user_id", "left_semi")
    latest = latest_personal_record(records, keys).select("user_id", "dob", "gender", "phone")
    joined = gaps.join(latest, "user_id", "left")
    return joined.select(
        "user_id",
        age_in_years(parse_yyyymmdd(F.col("dob")), as_of).alias("age"),
        "gender",
        "days_between_reg_fl",
        "days_between_fl_df",
        "has_return_date",
        F.when(F.col("phone") == F.lit(""), F.lit(0)).otherwise(F.lit(1)).cast("int").alias("has_phone_number"),
    )
