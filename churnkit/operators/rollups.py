"""Daily activity rollups: one row per player and day with at least one counted event.

Each rollup filters its raw table on the event timestamp (pushed into the scan),
removes replayed rows, and aggregates by (user_id, day).  Replays are removed by
their id before the daily aggregate; the daily aggregate is partial on the map
side, so a player with very many events (such as the observer account) still
reaches the reducer as one row per map task and day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions.columns import midnight
from churnkit.params import DATA_RANGE, PAYMENT_PROJECTS, TECHNICAL_END_REASONS, Period


def _in_range(ts_col: str, days: Period):
    return (F.col(ts_col) >= midnight(days.start)) & (F.col(ts_col) < midnight(days.end))


def of_players(rows: DataFrame, players: DataFrame | None, key: str = "user_id") -> DataFrame:
    """The rows of the given players (all without ``players``), dropped before anything is shuffled by event id."""
    if players is None:
        return rows
    return rows.join(players.select(F.col("user_id").alias(key)), key, "left_semi")


def daily_payments(payments: DataFrame, days: Period = DATA_RANGE,
                   projects: tuple[int, ...] = PAYMENT_PROJECTS) -> DataFrame:
    """Amount paid (exact decimal sum, refunds included) and distinct transactions per booking day."""
    rows = (
        payments.filter(
            F.col("project_id").isin(*projects)
            & (F.col("log_dt") >= F.lit(days.start)) & (F.col("log_dt") < F.lit(days.end))
        )
        .select("txn_id", F.col("global_user_id").alias("user_id"), "log_dt", "pay_amt")
        .dropDuplicates(["txn_id"])
    )
    return rows.groupBy("log_dt", "user_id").agg(
        F.sum(F.col("pay_amt").cast("decimal(38,10)")).cast("double").alias("pay_amt"),
        F.count(F.lit(1)).cast("int").alias("trans_amt"),
    )


def daily_reports(complaints: DataFrame, days: Period = DATA_RANGE) -> DataFrame:
    """Complaints each player filed against another player, per day of filing.

    Complaint ids are unique, so counting rows counts distinct complaints; a
    self-report is ignored.
    """
    rows = complaints.filter(_in_range("created_ts", days) & (F.col("reporter_id") != F.col("reported_id")))
    return rows.groupBy(F.to_date("created_ts").alias("log_dt"), F.col("reporter_id").alias("user_id")).agg(
        F.count(F.lit(1)).cast("int").alias("reports_amt")
    )


def reported_players(complaints: DataFrame) -> DataFrame:
    """Every player someone else has reported, over the whole complaint history."""
    return (
        complaints.filter(F.col("reporter_id") != F.col("reported_id"))
        .select(F.col("reported_id").alias("user_id"))
        .distinct()
    )


def shared_with_reported(part: DataFrame, reported_part: DataFrame) -> DataFrame:
    """The rows of ``part`` whose match has a reported participant other than the row's own player.

    ``reported_part`` has match_id and user_id of the reported participants.  No pairs of
    participants are formed: two or more distinct ones are there exactly when the smallest and
    the largest id differ.
    """
    per_match = reported_part.groupBy("match_id").agg(
        F.min("user_id").alias("_min_rep"), F.max("user_id").alias("_max_rep"))
    return (
        part.join(per_match, "match_id", "inner")
        .filter((F.col("_min_rep") != F.col("_max_rep")) | (F.col("_min_rep") != F.col("user_id")))
        .drop("_min_rep", "_max_rep")
    )


def daily_abusers(match_players: DataFrame, complaints: DataFrame, days: Period = DATA_RANGE,
                  players: DataFrame | None = None) -> DataFrame:
    """Matches per player and day shared with another participant whom others reported.

    No participant pairs are formed.  A per-match aggregate (partial on the map side, so
    even a huge match costs one row per map task) keeps the smallest and largest reported
    participant; joined back on the match, a player counts it when those differ (two or
    more reported participants) or when the one reported participant is someone else.
    Only (player, day) rows in ``days``, and of ``players`` if given, are counted.  Every
    row of their matches tells who took part, whatever its day; other matches are left out.
    """
    part = (of_players(match_players.filter(_in_range("start_ts", days)), players)
            .select("match_id", "user_id", F.to_date("start_ts").alias("log_dt")).distinct())
    reported_part = (match_players.select("match_id", "user_id")
                     .join(reported_players(complaints), "user_id", "left_semi")
                     .join(part.select("match_id"), "match_id", "left_semi"))
    counted = shared_with_reported(part, reported_part)
    return counted.groupBy("log_dt", "user_id").agg(F.count(F.lit(1)).cast("int").alias("sess_with_abusers_amt"))


def daily_logins(sessions: DataFrame, days: Period = DATA_RANGE,
                 technical: tuple[str, ...] = TECHNICAL_END_REASONS) -> DataFrame:
    """Distinct client sessions and technical disconnects per login day."""
    rows = (
        sessions.filter(_in_range("login_ts", days))
        .select("session_id", "user_id", F.to_date("login_ts").alias("log_dt"), "end_reason")
        .dropDuplicates(["session_id"])
    )
    return rows.groupBy("log_dt", "user_id").agg(
        F.count_if(F.coalesce(F.col("end_reason").isin(*technical), F.lit(False))).cast("int").alias("disconnect_amt"),
        F.count(F.lit(1)).cast("int").alias("session_amt"),
    )


def daily_pings(pings: DataFrame, days: Period = DATA_RANGE) -> DataFrame:
    """Mean over a day's distinct samples of the lowest non-null ping in each sample.

    Error values (-1) are kept, so the mean can be negative; samples with no
    non-null ping are ignored.
    """
    rows = (
        pings.filter(_in_range("measured_ts", days))
        .select("sample_id", "user_id", F.to_date("measured_ts").alias("log_dt"),
                F.array_min("pings_ms").alias("_min_ping"))
        .filter(F.col("_min_ping").isNotNull())
        .dropDuplicates(["sample_id"])
    )
    return rows.groupBy("log_dt", "user_id").agg(
        (F.sum("_min_ping").cast("double") / F.count(F.lit(1))).alias("avg_min_ping")
    )


def _rate(flag_col: str):
    """Share of true values among the non-null ones; null when there are none."""
    n = F.count(flag_col)
    return F.when(n > 0, F.sum(F.col(flag_col).cast("int")).cast("double") / n)


def daily_sessions(match_players: DataFrame, days: Period = DATA_RANGE) -> DataFrame:
    """Match performance per player and day of match start.

    Identical rows count once; a rejoin row (same match and player, other values)
    counts as its own row.  kd is null when the death sum is 0 or null.  Rows meet by player and
    day, where they are both made distinct and added up, so they are shuffled once.
    """
    rows = match_players.filter(_in_range("start_ts", days))
    day = F.to_date("start_ts").alias("log_dt")
    if rows.isStreaming:  # state is kept by all columns of a row
        rows = rows.distinct().select("*", day)
    else:
        rows = rows.select("*", day).repartition("log_dt", "user_id").distinct()
    kills = F.sum("kills")
    deaths = F.sum("deaths")
    return rows.groupBy("log_dt", "user_id").agg(
        F.when(deaths != F.lit(0), kills.cast("double") / deaths.cast("double")).alias("kd"),
        _rate("won").alias("win_rate"),
        _rate("left_early").alias("leavings_rate"),
        F.sum("seconds").cast("double").alias("session_player"),
    )


def daily_shop(purchases: DataFrame, days: Period = DATA_RANGE) -> DataFrame:
    """Silver and gold spent per player and day; currency compared trimmed and lower-cased."""
    currency = F.lower(F.trim(F.col("currency")))
    rows = (
        purchases.filter(_in_range("purchase_ts", days))
        .select("purchase_id", "user_id", F.to_date("purchase_ts").alias("log_dt"),
                currency.alias("_currency"), "amount")
        .filter(F.col("_currency").isin("silver", "gold"))
        .dropDuplicates(["purchase_id"])
    )

    def spent(name):
        return F.coalesce(F.sum(F.when(F.col("_currency") == F.lit(name), F.col("amount"))), F.lit(0)).cast("int")

    return rows.groupBy("log_dt", "user_id").agg(spent("silver").alias("silver_spent"),
                                                 spent("gold").alias("gold_spent"))


@dataclass(frozen=True)
class Rollup:
    """A daily table: its name, the raw tables it reads and its metric columns."""

    name: str
    sources: tuple[str, ...]
    metrics: tuple[str, ...]
    schema: str

    def build(self, tables, days: Period = DATA_RANGE, players: DataFrame | None = None) -> DataFrame:
        """Compute this rollup from a ``Warehouse``-like object, for all players or those of ``players``."""
        if self.name == "payments":
            return daily_payments(of_players(tables.payment_txns(), players, "global_user_id"), days)
        if self.name == "reports":
            return daily_reports(of_players(tables.complaints(), players, "reporter_id"), days)
        if self.name == "abusers":
            return daily_abusers(tables.match_players(), tables.complaints(), days, players)
        if self.name == "logins":
            return daily_logins(of_players(tables.client_sessions(), players), days)
        if self.name == "pings":
            return daily_pings(of_players(tables.ping_samples(), players), days)
        if self.name == "sessions":
            return daily_sessions(of_players(tables.match_players(), players), days)
        if self.name == "shop":
            return daily_shop(of_players(tables.shop_purchases(), players), days)
        raise KeyError(self.name)


ROLLUPS = (
    Rollup("payments", ("payment_txns",), ("pay_amt", "trans_amt"),
           "log_dt date, user_id string, pay_amt double, trans_amt int"),
    Rollup("reports", ("complaints",), ("reports_amt",),
           "log_dt date, user_id string, reports_amt int"),
    Rollup("abusers", ("complaints", "match_players"), ("sess_with_abusers_amt",),
           "log_dt date, user_id string, sess_with_abusers_amt int"),
    Rollup("logins", ("client_sessions",), ("disconnect_amt", "session_amt"),
           "log_dt date, user_id string, disconnect_amt int, session_amt int"),
    Rollup("pings", ("ping_samples",), ("avg_min_ping",),
           "log_dt date, user_id string, avg_min_ping double"),
    Rollup("sessions", ("match_players",), ("kd", "win_rate", "leavings_rate", "session_player"),
           "log_dt date, user_id string, kd double, win_rate double, leavings_rate double, session_player double"),
    Rollup("shop", ("shop_purchases",), ("silver_spent", "gold_spent"),
           "log_dt date, user_id string, silver_spent int, gold_spent int"),
)

ROLLUP_BY_NAME = {r.name: r for r in ROLLUPS}


def as_daily_table(daily: DataFrame, rollup: Rollup) -> DataFrame:
    """Columns in table order, player id as decimal text."""
    return daily.select("log_dt", F.col("user_id").cast("string").alias("user_id"), *rollup.metrics)
