"""Cohort labelling: who churned in a month, who stayed, and their state on the anchor day.

Every player of the game gets at most one label.  A churned player's anchor is the
day of the last login; a retained player's anchor is a repeatable pseudo-random day
of the month drawn from a hash of the player id, so recomputing the plan (for
example after an executor is lost) gives the same anchor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions.columns import midnight, unit_hash
from churnkit.params import (
    GAME_PROJECT,
    LEVEL_BAND,
    PAYMENT_PROJECTS,
    RETENTION_GAP_DAYS,
    SEED,
    TRAIN_PERIOD,
    Period,
)

COHORT_COLUMNS = ("user_id", "is_churned", "login_last_dt")


def game_accounts(accounts: DataFrame, project: int = GAME_PROJECT) -> DataFrame:
    return accounts.filter(F.col("project_id") == F.lit(project))


def churned_users(accounts: DataFrame, period: Period = TRAIN_PERIOD, project: int = GAME_PROJECT) -> DataFrame:
    """Players whose last login falls in ``period``; anchored on that day, label 1."""
    rows = game_accounts(accounts, project).filter(
        (F.col("login_last_ts") >= midnight(period.start)) & (F.col("login_last_ts") < midnight(period.end))
    )
    return rows.select(
        "user_id",
        F.lit(1).cast("int").alias("is_churned"),
        F.to_date("login_last_ts").alias("login_last_dt"),
    )


def retained_users(accounts: DataFrame, period: Period = TRAIN_PERIOD, project: int = GAME_PROJECT,
                   gap_days: int = RETENTION_GAP_DAYS, seed: int = SEED) -> DataFrame:
    """Long-standing players still active well after ``period``; label 0.

    The anchor is ``start + floor((days - 1) * u + 0.5)`` with ``u`` the player's
    ``anchor`` hash, so it lies in the period and the first and last day get half weight.
    """
    first_before = period.start - dt.timedelta(days=gap_days)
    last_after = period.end + dt.timedelta(days=gap_days)
    rows = game_accounts(accounts, project).filter(
        (F.col("login_first_ts") < midnight(first_before)) & (F.col("login_last_ts") > midnight(last_after))
    )
    offset = F.floor(F.lit(float(period.days - 1)) * unit_hash(F.col("user_id"), "anchor", seed) + F.lit(0.5))
    return rows.select(
        "user_id",
        F.lit(0).cast("int").alias("is_churned"),
        F.date_add(F.lit(period.start), offset.cast("int")).alias("login_last_dt"),
    )


def cohort_labels(accounts: DataFrame, period: Period = TRAIN_PERIOD, project: int = GAME_PROJECT,
                  gap_days: int = RETENTION_GAP_DAYS, seed: int = SEED) -> DataFrame:
    """Churned and retained players together (the two sets cannot overlap)."""
    return churned_users(accounts, period, project).unionByName(
        retained_users(accounts, period, project, gap_days, seed)
    )


def daily_max_level(snapshots: DataFrame, period: Period = TRAIN_PERIOD) -> DataFrame:
    """Highest non-null level per player and snapshot day in ``period``."""
    rows = snapshots.filter(
        (F.col("snap_dt") >= F.lit(period.start)) & (F.col("snap_dt") < F.lit(period.end))
        & F.col("level").isNotNull()
    )
    return rows.groupBy("snap_dt", "user_id").agg(F.max("level").cast("int").alias("level"))


def level_at_anchor(cohort: DataFrame, snapshots: DataFrame, level_band: tuple[int, int] = LEVEL_BAND,
                    period: Period | None = None) -> DataFrame:
    """The cohort with each player's highest level on exactly the anchor day, inside the band.

    Not an as-of lookup: a player without a snapshot on the anchor day is dropped.
    ``period`` (the one the cohort was drawn for) bounds the snapshot scan.
    """
    snaps = snapshots.filter(F.col("level").isNotNull())
    if period is not None:
        snaps = snaps.filter((F.col("snap_dt") >= F.lit(period.start)) & (F.col("snap_dt") < F.lit(period.end)))
    snaps = snaps.select("user_id", F.col("snap_dt").alias("login_last_dt"), "level")
    joined = cohort.join(snaps, ["user_id", "login_last_dt"], "inner")
    lo, hi = level_band
    return (
        joined.groupBy(*COHORT_COLUMNS)
        .agg(F.max("level").cast("int").alias("level"))
        .filter(F.col("level").between(lo, hi))
        .select(*COHORT_COLUMNS, "level")
    )


def payments_to_anchor(cohort: DataFrame, payments: DataFrame, period: Period = TRAIN_PERIOD,
                       projects: tuple[int, ...] = PAYMENT_PROJECTS) -> DataFrame:
    """One row per (player, distinct transaction) booked on or before the player's anchor."""
    txns = (
        payments.filter(F.col("project_id").isin(*projects) & (F.col("log_dt") < F.lit(period.end)))
        .select(F.col("global_user_id").alias("user_id"), "txn_id", "log_dt", "pay_amt")
        .join(cohort.select("user_id"), "user_id", "left_semi")  # before the shuffle by transaction
        .dropDuplicates(["txn_id"])
    )
    joined = txns.join(cohort.select("user_id", "login_last_dt"), "user_id", "inner")
    return joined.filter(F.col("log_dt") <= F.col("login_last_dt"))


def spend_to_anchor(cohort: DataFrame, payments: DataFrame, period: Period = TRAIN_PERIOD,
                    projects: tuple[int, ...] = PAYMENT_PROJECTS, payers_only: bool = True) -> DataFrame:
    """Total paid up to and including the anchor day (refunds included).

    Summed as an exact decimal so the total does not depend on row order.  With
    ``payers_only`` players without a qualifying payment are dropped; otherwise they
    get 0, as do players whose amounts are all null.
    """
    rows = payments_to_anchor(cohort, payments, period, projects)
    totals = rows.groupBy("user_id").agg(
        F.coalesce(F.sum(F.col("pay_amt").cast("decimal(38,10)")), F.lit(0)).cast("double").alias("donate_total")
    )
    if payers_only:
        return totals
    return cohort.select("user_id").join(totals, "user_id", "left").select(
        "user_id", F.coalesce(F.col("donate_total"), F.lit(0.0)).alias("donate_total")
    )


def churn_sample(accounts: DataFrame, snapshots: DataFrame, payments: DataFrame,
                 period: Period = TRAIN_PERIOD, level_band: tuple[int, int] = LEVEL_BAND,
                 project: int = GAME_PROJECT, projects: tuple[int, ...] = PAYMENT_PROJECTS,
                 seed: int = SEED, payers_only: bool = True) -> DataFrame:
    """The labelled cohort with level on the anchor day and spend up to it."""
    cohort = cohort_labels(accounts, period, project, seed=seed)
    levels = level_at_anchor(cohort, snapshots, level_band, period)
    spend = spend_to_anchor(cohort, payments, period, projects, payers_only)
    return levels.join(spend, "user_id", "inner").select(*COHORT_COLUMNS, "level", "donate_total")
