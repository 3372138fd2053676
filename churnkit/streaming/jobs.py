"""Streaming jobs over a folder of raw tables.

Each job runs the streaming rollup over the files of its raw table(s), in file
order and ``files_per_batch`` at a time, until everything available is consumed,
and returns the daily table the stream keeps.  ``run_dir`` holds the checkpoint
and the changelog; passing the same ``run_dir`` again resumes the stream from its
saved progress instead of starting over.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from churnkit.params import DATA_RANGE, TRAIN_PERIOD, Period
from churnkit.plans.loading import open_store
from churnkit.sources.warehouse import Warehouse
from churnkit.streaming.absences import ABSENT_DAYS, run_absence_stream
from churnkit.streaming.cohort import run_cohort_stream
from churnkit.streaming.replay import file_groups, stream_path
from churnkit.streaming.rollups import (
    STREAM_SOURCES,
    run_abusers_stream,
    run_late_cutoff_logins,
    run_rollup_stream,
)


def _run_dir(spark: SparkSession, tables_dir: str, name: str, run_dir: str | None) -> str:
    if run_dir:
        return run_dir.rstrip("/")
    return f"{open_store(spark, tables_dir).root}/streams/{name}/{uuid.uuid4().hex}"


def stream_daily(spark: SparkSession, tables_dir: str, name: str, run_dir: str | None = None, files_per_batch: int = 1000,
                 days: Period = DATA_RANGE) -> DataFrame:
    """One single-table daily rollup maintained by a stream over its raw table."""
    run = _run_dir(spark, tables_dir, f"daily_{name}", run_dir)
    warehouse, table = Warehouse(spark, tables_dir), STREAM_SOURCES[name]
    for names in file_groups(warehouse, table, files_per_batch):
        daily = run_rollup_stream(spark, name, stream_path(warehouse, table), f"{run}/state", days, names, files_per_batch)
    return daily


def stream_daily_payments(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Daily payments kept current while payment_txns streams in."""
    return stream_daily(spark, tables_dir, "payments", run_dir)


def stream_daily_reports(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Daily complaints filed, kept current while complaints streams in."""
    return stream_daily(spark, tables_dir, "reports", run_dir)


def stream_daily_logins(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Daily sessions and disconnects kept current while client_sessions streams in."""
    return stream_daily(spark, tables_dir, "logins", run_dir)


def stream_daily_pings(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Daily nearest-server ping kept current while ping_samples streams in."""
    return stream_daily(spark, tables_dir, "pings", run_dir)


def stream_daily_sessions(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Daily match performance kept current while match_players streams in."""
    return stream_daily(spark, tables_dir, "sessions", run_dir)


def stream_daily_shop(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Daily silver and gold spent kept current while shop_purchases streams in."""
    return stream_daily(spark, tables_dir, "shop", run_dir)


def stream_daily_abusers(spark: SparkSession, tables_dir: str, run_dir: str | None = None, files_per_batch: int = 1000,
                         days: Period = DATA_RANGE) -> DataFrame:
    """Daily matches shared with reported players, kept current while matches and complaints stream in."""
    run = _run_dir(spark, tables_dir, "daily_abusers", run_dir)
    warehouse, tables = Warehouse(spark, tables_dir), ("match_players", "complaints")
    groups = [file_groups(warehouse, table, files_per_batch) for table in tables]
    for k in range(max(map(len, groups))):
        names = [own[min(k, len(own) - 1)] for own in groups]  # a group that was read before adds nothing
        daily = run_abusers_stream(spark, *(stream_path(warehouse, table) for table in tables), f"{run}/state", days, *names,
                                   files_per_batch)
    return daily


def stream_logins_late_cutoff(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                              cutoff: str = "2 days", files_per_batch: int = 1000, days: Period = DATA_RANGE) -> DataFrame:
    """Daily logins over the session stream, leaving out sessions that arrive after the event-time cutoff."""
    run = _run_dir(spark, tables_dir, "logins_late_cutoff", run_dir)
    warehouse, table = Warehouse(spark, tables_dir), "client_sessions"
    for names in file_groups(warehouse, table, files_per_batch):
        daily = run_late_cutoff_logins(spark, stream_path(warehouse, table), f"{run}/state", cutoff, days, names, files_per_batch)
    return daily


def stream_cohort_labels(spark: SparkSession, tables_dir: str, run_dir: str | None = None, files_per_batch: int = 1000,
                         period: Period = TRAIN_PERIOD) -> DataFrame:
    """The period's labelled players, kept current while client_sessions streams in."""
    run = _run_dir(spark, tables_dir, "cohort_labels", run_dir)
    warehouse, table = Warehouse(spark, tables_dir), "client_sessions"
    for names in file_groups(warehouse, table, files_per_batch):
        labels = run_cohort_stream(spark, stream_path(warehouse, table), warehouse.accounts(), f"{run}/state", period, names, files_per_batch)
    return labels


def stream_player_absences(spark: SparkSession, tables_dir: str, run_dir: str | None = None, files_per_batch: int = 1000,
                           days: int = ABSENT_DAYS) -> DataFrame:
    """Players' absences of more than ``days``, kept current while client_sessions streams in."""
    run = _run_dir(spark, tables_dir, "player_absences", run_dir)
    warehouse, table = Warehouse(spark, tables_dir), "client_sessions"
    for names in file_groups(warehouse, table, files_per_batch):
        found = run_absence_stream(spark, stream_path(warehouse, table), f"{run}/state", days, names, files_per_batch)
    return found
