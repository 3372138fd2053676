"""Jobs for the seven daily activity tables and the per-source look-back means.

The SQL constants state each result in DuckDB's dialect over views named as the
raw tables (days 2019-01-01 to 2020-01-01; cohort of the training month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import cohort as co
from churnkit.operators.lookback import active_player_means, lookback_days, lookback_means
from churnkit.operators.rollups import ROLLUP_BY_NAME, as_daily_table
from churnkit.params import DATA_RANGE, TRAIN_PERIOD, WINDOWS, Period
from churnkit.plans.cohort_jobs import CHURN_SAMPLE_SQL, COHORT_LABELS_SQL, materialized_sample
from churnkit.session import ensure_checkpoint_dir
from churnkit.sources.warehouse import Warehouse

_DAYS = "{col} >= TIMESTAMP '2019-01-01' AND {col} < TIMESTAMP '2020-01-01'"

DAILY_PAYMENTS_SQL = """
SELECT log_dt, CAST(global_user_id AS VARCHAR) AS user_id,
       CAST(sum(CAST(pay_amt AS DECIMAL(38, 10))) AS DOUBLE) AS pay_amt, CAST(count(*) AS INTEGER) AS trans_amt
FROM (SELECT DISTINCT txn_id, global_user_id, log_dt, pay_amt FROM payment_txns
      WHERE project_id IN (10, 20, 30) AND log_dt >= DATE '2019-01-01' AND log_dt < DATE '2020-01-01')
GROUP BY log_dt, global_user_id
"""

DAILY_REPORTS_SQL = f"""
SELECT CAST(created_ts AS DATE) AS log_dt, CAST(reporter_id AS VARCHAR) AS user_id,
       CAST(count(DISTINCT complaint_id) AS INTEGER) AS reports_amt
FROM complaints
WHERE reporter_id <> reported_id AND {_DAYS.format(col='created_ts')}
GROUP BY 1, 2
"""

DAILY_ABUSERS_SQL = """
WITH rep AS (SELECT DISTINCT reported_id AS user_id FROM complaints WHERE reporter_id <> reported_id),
p AS (SELECT DISTINCT match_id, user_id, CAST(start_ts AS DATE) AS log_dt FROM match_players),
counted AS (
  SELECT DISTINCT a.match_id, a.user_id, a.log_dt
  FROM p a JOIN p b ON a.match_id = b.match_id AND a.user_id <> b.user_id
  JOIN rep r ON b.user_id = r.user_id
  WHERE a.log_dt >= DATE '2019-01-01' AND a.log_dt < DATE '2020-01-01'
)
SELECT log_dt, CAST(user_id AS VARCHAR) AS user_id, CAST(count(DISTINCT match_id) AS INTEGER) AS sess_with_abusers_amt
FROM counted GROUP BY 1, 2
"""

DAILY_LOGINS_SQL = f"""
SELECT log_dt, CAST(user_id AS VARCHAR) AS user_id,
       CAST(sum(CASE WHEN end_reason IN ('disconnect', 'timeout', 'crash') THEN 1 ELSE 0 END) AS INTEGER) AS disconnect_amt,
       CAST(count(*) AS INTEGER) AS session_amt
FROM (SELECT DISTINCT session_id, user_id, CAST(login_ts AS DATE) AS log_dt, end_reason FROM client_sessions
      WHERE {_DAYS.format(col='login_ts')})
GROUP BY 1, 2
"""

DAILY_PINGS_SQL = f"""
SELECT log_dt, CAST(user_id AS VARCHAR) AS user_id, CAST(sum(v) AS DOUBLE) / count(*) AS avg_min_ping
FROM (SELECT DISTINCT sample_id, user_id, CAST(measured_ts AS DATE) AS log_dt, list_min(pings_ms) AS v
      FROM ping_samples WHERE {_DAYS.format(col='measured_ts')})
WHERE v IS NOT NULL
GROUP BY 1, 2
"""

DAILY_SESSIONS_SQL = f"""
SELECT CAST(start_ts AS DATE) AS log_dt, CAST(user_id AS VARCHAR) AS user_id,
       CASE WHEN sum(deaths) <> 0 THEN CAST(sum(kills) AS DOUBLE) / CAST(sum(deaths) AS DOUBLE) END AS kd,
       CASE WHEN count(won) > 0 THEN CAST(sum(CAST(won AS INTEGER)) AS DOUBLE) / count(won) END AS win_rate,
       CASE WHEN count(left_early) > 0
            THEN CAST(sum(CAST(left_early AS INTEGER)) AS DOUBLE) / count(left_early) END AS leavings_rate,
       CAST(sum(seconds) AS DOUBLE) AS session_player
FROM (SELECT DISTINCT * FROM match_players WHERE {_DAYS.format(col='start_ts')})
GROUP BY 1, 2
"""

DAILY_SHOP_SQL = f"""
SELECT log_dt, CAST(user_id AS VARCHAR) AS user_id,
       CAST(coalesce(sum(CASE WHEN cur = 'silver' THEN amount END), 0) AS INTEGER) AS silver_spent,
       CAST(coalesce(sum(CASE WHEN cur = 'gold' THEN amount END), 0) AS INTEGER) AS gold_spent
FROM (SELECT DISTINCT purchase_id, user_id, CAST(purchase_ts AS DATE) AS log_dt, lower(trim(currency)) AS cur, amount
      FROM shop_purchases WHERE {_DAYS.format(col='purchase_ts')} AND lower(trim(currency)) IN ('silver', 'gold'))
GROUP BY 1, 2
"""

DAILY_SQL = {
    "payments": DAILY_PAYMENTS_SQL,
    "reports": DAILY_REPORTS_SQL,
    "abusers": DAILY_ABUSERS_SQL,
    "logins": DAILY_LOGINS_SQL,
    "pings": DAILY_PINGS_SQL,
    "sessions": DAILY_SESSIONS_SQL,
    "shop": DAILY_SHOP_SQL,
}


def _is_integral(metric: str) -> bool:
    for rollup in ROLLUP_BY_NAME.values():
        for field in rollup.schema.split(","):
            name, kind = field.split()
            if name == metric:
                return kind == "int"
    raise KeyError(metric)


def lookback_means_sql(daily_sql: str, metrics, cohort_sql: str = CHURN_SAMPLE_SQL, head=("user_id",),
                       windows=WINDOWS) -> str:
    """Look-back means of one daily table for a cohort, stated in SQL."""
    def mean(m, lo, hi):
        cond = f"j.off BETWEEN {lo} AND {hi} AND j.{m} IS NOT NULL"
        if _is_integral(m):
            return f"CAST(sum(j.{m}) FILTER (WHERE {cond}) AS DOUBLE) / count(j.{m}) FILTER (WHERE {cond})"
        return (f"list_reduce(list_sort(list(CAST(j.{m} AS DOUBLE)) FILTER (WHERE {cond})), lambda a, b: a + b)"
                f" / count(j.{m}) FILTER (WHERE {cond})")

    means = ",\n       ".join(
        f"{mean(m, lo, hi)} AS {m}_{i}" for m in metrics for i, (lo, hi) in enumerate(windows, start=1)
    )
    cols = ", ".join(f"c.{h}" for h in head)
    return f"""
WITH cohort AS ({cohort_sql}),
daily AS ({daily_sql}),
j AS (SELECT d.*, (c.login_last_dt - d.log_dt) + 1 AS off FROM cohort c JOIN daily d ON c.user_id = d.user_id)
SELECT {cols},
       {means}
FROM cohort c LEFT JOIN j ON c.user_id = j.user_id
GROUP BY {cols}
"""


LOOKBACK_PAYMENTS_MEANS_SQL = lookback_means_sql(DAILY_PAYMENTS_SQL, ROLLUP_BY_NAME["payments"].metrics)
LOOKBACK_REPORTS_MEANS_SQL = lookback_means_sql(DAILY_REPORTS_SQL, ROLLUP_BY_NAME["reports"].metrics)
LOOKBACK_ABUSERS_MEANS_SQL = lookback_means_sql(DAILY_ABUSERS_SQL, ROLLUP_BY_NAME["abusers"].metrics)
LOOKBACK_LOGINS_MEANS_SQL = lookback_means_sql(DAILY_LOGINS_SQL, ROLLUP_BY_NAME["logins"].metrics)
LOOKBACK_PINGS_MEANS_SQL = lookback_means_sql(DAILY_PINGS_SQL, ROLLUP_BY_NAME["pings"].metrics)
LOOKBACK_SESSIONS_MEANS_SQL = lookback_means_sql(DAILY_SESSIONS_SQL, ROLLUP_BY_NAME["sessions"].metrics)
LOOKBACK_SHOP_MEANS_SQL = lookback_means_sql(DAILY_SHOP_SQL, ROLLUP_BY_NAME["shop"].metrics)
COHORT_PAYMENT_LOOKBACK_SQL = lookback_means_sql(
    DAILY_PAYMENTS_SQL, ROLLUP_BY_NAME["payments"].metrics, COHORT_LABELS_SQL,
    head=("user_id", "is_churned", "login_last_dt"),
)


def daily_table(spark: SparkSession, tables_dir: str, name: str, days: Period = DATA_RANGE) -> DataFrame:
    """One daily table in its published layout."""
    rollup = ROLLUP_BY_NAME[name]
    return as_daily_table(rollup.build(Warehouse(spark, tables_dir), days), rollup)


def daily_payments_table(spark: SparkSession, tables_dir: str, days: Period = DATA_RANGE) -> DataFrame:
    """Amount paid and transactions per player and booking day."""
    return daily_table(spark, tables_dir, "payments", days)


def daily_reports_table(spark: SparkSession, tables_dir: str, days: Period = DATA_RANGE) -> DataFrame:
    """Complaints filed per player and day."""
    return daily_table(spark, tables_dir, "reports", days)


def daily_abusers_table(spark: SparkSession, tables_dir: str, days: Period = DATA_RANGE) -> DataFrame:
    """Matches shared with reported players per player and day."""
    return daily_table(spark, tables_dir, "abusers", days)


def daily_logins_table(spark: SparkSession, tables_dir: str, days: Period = DATA_RANGE) -> DataFrame:
    """Client sessions and technical disconnects per player and day."""
    return daily_table(spark, tables_dir, "logins", days)


def daily_pings_table(spark: SparkSession, tables_dir: str, days: Period = DATA_RANGE) -> DataFrame:
    """Mean nearest-server ping per player and day."""
    return daily_table(spark, tables_dir, "pings", days)


def daily_sessions_table(spark: SparkSession, tables_dir: str, days: Period = DATA_RANGE) -> DataFrame:
    """Match performance per player and day."""
    return daily_table(spark, tables_dir, "sessions", days)


def daily_shop_table(spark: SparkSession, tables_dir: str, days: Period = DATA_RANGE) -> DataFrame:
    """Silver and gold spent per player and day."""
    return daily_table(spark, tables_dir, "shop", days)


def lookback_source_means(spark: SparkSession, tables_dir: str, name: str, period: Period = TRAIN_PERIOD,
                          windows=WINDOWS, data_range: Period = DATA_RANGE) -> DataFrame:
    """Look-back means of one daily table for the labelled cohort of ``period``."""
    wh = Warehouse(spark, tables_dir)
    rollup = ROLLUP_BY_NAME[name]
    sample = materialized_sample(spark, tables_dir, period)
    daily = rollup.build(wh, lookback_days(period, windows, data_range), players=sample)
    means = lookback_means(sample, daily, rollup.metrics, windows)
    return means.withColumn("user_id", F.col("user_id").cast("string"))


def lookback_payments_means(spark: SparkSession, tables_dir: str, period: Period = TRAIN_PERIOD) -> DataFrame:
    """Mean daily money paid and transactions in each look-back window."""
    return lookback_source_means(spark, tables_dir, "payments", period)


def lookback_reports_means(spark: SparkSession, tables_dir: str, period: Period = TRAIN_PERIOD) -> DataFrame:
    """Mean daily complaints filed in each look-back window."""
    return lookback_source_means(spark, tables_dir, "reports", period)


def lookback_abusers_means(spark: SparkSession, tables_dir: str, period: Period = TRAIN_PERIOD) -> DataFrame:
    """Mean daily matches shared with reported players in each look-back window."""
    return lookback_source_means(spark, tables_dir, "abusers", period)


def lookback_logins_means(spark: SparkSession, tables_dir: str, period: Period = TRAIN_PERIOD) -> DataFrame:
    """Mean daily sessions and disconnects in each look-back window."""
    return lookback_source_means(spark, tables_dir, "logins", period)


def lookback_pings_means(spark: SparkSession, tables_dir: str, period: Period = TRAIN_PERIOD) -> DataFrame:
    """Mean daily nearest-server ping in each look-back window."""
    return lookback_source_means(spark, tables_dir, "pings", period)


def lookback_sessions_means(spark: SparkSession, tables_dir: str, period: Period = TRAIN_PERIOD) -> DataFrame:
    """Mean daily match performance in each look-back window."""
    return lookback_source_means(spark, tables_dir, "sessions", period)


def lookback_shop_means(spark: SparkSession, tables_dir: str, period: Period = TRAIN_PERIOD) -> DataFrame:
    """Mean daily silver and gold spent in each look-back window."""
    return lookback_source_means(spark, tables_dir, "shop", period)


def cohort_payment_lookback(spark: SparkSession, tables_dir: str, period: Period = TRAIN_PERIOD,
                            windows=WINDOWS, data_range: Period = DATA_RANGE) -> DataFrame:
    """Payment look-back means for every labelled player, without level or spend filters."""
    wh = Warehouse(spark, tables_dir)
    rollup = ROLLUP_BY_NAME["payments"]
    ensure_checkpoint_dir(spark)
    cohort = co.cohort_labels(wh.accounts(), period).checkpoint(eager=True)
    daily = rollup.build(wh, lookback_days(period, windows, data_range), players=cohort)
    means = active_player_means(cohort, daily, rollup.metrics, windows)
    return cohort.join(means, "user_id", "left").withColumn("user_id", F.col("user_id").cast("string"))
