"""Jobs over a folder of raw tables: cohort labels, levels, spend and profiles.

Each job takes ``(spark, tables_dir)`` plus keyword parameters whose defaults are
the training month, and returns a DataFrame in its published layout (player ids as
decimal text).  The SQL constants state the same results in DuckDB's dialect over
views named as the raw tables; the test suite compares the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import cohort as co
from churnkit.operators import profiles as pr
from churnkit.params import AS_OF, LEVEL_BAND, TRAIN_PERIOD, Period
from churnkit.session import ensure_checkpoint_dir
from churnkit.sources.warehouse import Warehouse


def _day(d) -> str:
    return f"DATE '{d.isoformat()}'"


def _midnight(d) -> str:
    return f"TIMESTAMP '{d.isoformat()}'"


def churned_users_sql(period: Period = TRAIN_PERIOD) -> str:
    return f"""
SELECT CAST(user_id AS VARCHAR) AS user_id, CAST(1 AS INTEGER) AS is_churned,
       CAST(login_last_ts AS DATE) AS login_last_dt
FROM accounts
WHERE project_id = 1234
  AND login_last_ts >= {_midnight(period.start)} AND login_last_ts < {_midnight(period.end)}
"""


def retained_users_sql(period: Period = TRAIN_PERIOD) -> str:
    first_before = period.start - dt.timedelta(days=30)
    last_after = period.end + dt.timedelta(days=30)
    return f"""
SELECT CAST(user_id AS VARCHAR) AS user_id, CAST(0 AS INTEGER) AS is_churned,
       {_day(period.start)} + CAST(floor({period.days - 1} * (('0x' || substr(md5('42:anchor:' || CAST(user_id AS VARCHAR)), 1, 8))::UBIGINT
                                           / 4294967296.0) + 0.5) AS INTEGER) AS login_last_dt
FROM accounts
WHERE project_id = 1234
  AND login_first_ts < {_midnight(first_before)} AND login_last_ts > {_midnight(last_after)}
"""


def cohort_labels_sql(period: Period = TRAIN_PERIOD) -> str:
    return f"""
{churned_users_sql(period)}
UNION ALL
{retained_users_sql(period)}
"""


def daily_max_level_sql(period: Period = TRAIN_PERIOD) -> str:
    return f"""
SELECT snap_dt, CAST(user_id AS VARCHAR) AS user_id, CAST(max(level) AS INTEGER) AS level
FROM level_snapshots
WHERE snap_dt >= {_day(period.start)} AND snap_dt < {_day(period.end)} AND level IS NOT NULL
GROUP BY snap_dt, user_id
"""


def level_at_anchor_sql(period: Period = TRAIN_PERIOD) -> str:
    return f"""
WITH cohort AS ({cohort_labels_sql(period)}),
levels AS ({daily_max_level_sql(period)})
SELECT c.user_id, c.is_churned, c.login_last_dt, l.level
FROM cohort c JOIN levels l ON c.user_id = l.user_id AND c.login_last_dt = l.snap_dt
WHERE l.level BETWEEN 1 AND 100
"""


def _payment_rows_sql(period: Period) -> str:
    return f"""
cohort AS ({cohort_labels_sql(period)}),
txns AS (
  SELECT DISTINCT txn_id, CAST(global_user_id AS VARCHAR) AS user_id, log_dt, pay_amt
  FROM payment_txns WHERE project_id IN (10, 20, 30) AND log_dt < {_day(period.end)}
),
paid AS (
  SELECT c.user_id, sum(CAST(t.pay_amt AS DECIMAL(38, 10))) AS total
  FROM cohort c JOIN txns t ON c.user_id = t.user_id AND t.log_dt <= c.login_last_dt
  GROUP BY c.user_id
)
"""


def spend_to_anchor_sql(period: Period = TRAIN_PERIOD) -> str:
    return f"""
WITH {_payment_rows_sql(period)}
SELECT user_id, CAST(coalesce(total, 0) AS DOUBLE) AS donate_total FROM paid
"""


def spend_to_anchor_all_sql(period: Period = TRAIN_PERIOD) -> str:
    return f"""
WITH {_payment_rows_sql(period)}
SELECT c.user_id, CAST(coalesce(p.total, 0) AS DOUBLE) AS donate_total
FROM cohort c LEFT JOIN paid p ON c.user_id = p.user_id
"""


def churn_sample_sql(period: Period = TRAIN_PERIOD) -> str:
    return f"""
WITH lvl AS ({level_at_anchor_sql(period)}),
spend AS ({spend_to_anchor_sql(period)})
SELECT l.user_id, l.is_churned, l.login_last_dt, l.level, s.donate_total
FROM lvl l JOIN spend s ON l.user_id = s.user_id
"""


CHURNED_USERS_SQL = churned_users_sql()
RETAINED_USERS_SQL = retained_users_sql()
COHORT_LABELS_SQL = cohort_labels_sql()
DAILY_MAX_LEVEL_SQL = daily_max_level_sql()
LEVEL_AT_ANCHOR_SQL = level_at_anchor_sql()
SPEND_TO_ANCHOR_SQL = spend_to_anchor_sql()
SPEND_TO_ANCHOR_ALL_SQL = spend_to_anchor_all_sql()
CHURN_SAMPLE_SQL = churn_sample_sql()


def _latest_record_sql(period: Period = TRAIN_PERIOD) -> str:
    return f"""
sample AS ({churn_sample_sql(period)}),
ranked AS (
  SELECT r.*, rank() OVER (PARTITION BY r.user_id ORDER BY r.created DESC) AS rk
  FROM personal_records r WHERE CAST(r.user_id AS VARCHAR) IN (SELECT user_id FROM sample)
),
latest AS (SELECT record_id, user_id, dob, gender, phone, created FROM ranked WHERE rk = 1)
"""


LATEST_PERSONAL_RECORD_SQL = f"""
WITH {_latest_record_sql()}
SELECT record_id, CAST(user_id AS VARCHAR) AS user_id, dob, gender, phone, created FROM latest
"""


_BIRTH_DATE = (
    "CASE WHEN regexp_full_match(coalesce(dob, ''), '[0-9]{8}') "
    "THEN CAST(try_strptime(dob, '%Y%m%d') AS DATE) END"
)

BIRTH_DATE_AGE_SQL = f"""
SELECT record_id, user_id, {_BIRTH_DATE} AS birth_date,
       CAST(floor((DATE '2019-11-01' - {_BIRTH_DATE}) / 365) AS INTEGER) AS age
FROM personal_records
"""

ACCOUNT_DAY_GAPS_SQL = """
SELECT user_id,
       CAST(coalesce(CAST(login_first_ts AS DATE) - CAST(register_ts AS DATE), -1) AS INTEGER) AS days_between_reg_fl,
       CAST(coalesce(CAST(donate_first_ts AS DATE) - CAST(login_first_ts AS DATE), -1) AS INTEGER) AS days_between_fl_df,
       CAST(CASE WHEN return_ts IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS has_return_date
FROM accounts WHERE project_id = 1234
"""


def profile_table_sql(period: Period = TRAIN_PERIOD) -> str:
    return f"""
WITH {_latest_record_sql(period)},
gaps AS ({ACCOUNT_DAY_GAPS_SQL})
SELECT CAST(g.user_id AS VARCHAR) AS user_id,
       CAST(floor((DATE '2019-11-01' - {_BIRTH_DATE.replace('dob', 'l.dob')}) / 365) AS INTEGER) AS age,
       l.gender, g.days_between_reg_fl, g.days_between_fl_df, g.has_return_date,
       CAST(CASE WHEN l.phone = '' THEN 0 ELSE 1 END AS INTEGER) AS has_phone_number
FROM gaps g LEFT JOIN latest l ON g.user_id = l.user_id
WHERE CAST(g.user_id AS VARCHAR) IN (SELECT user_id FROM sample)
"""


PROFILE_TABLE_SQL = profile_table_sql()


def _text_ids(df: DataFrame) -> DataFrame:
    return df.withColumn("user_id", F.col("user_id").cast("string"))


def churned_users(spark: SparkSession, tables_dir: str, period: Period = TRAIN_PERIOD) -> DataFrame:
    """Players whose last login is in the churn month, anchored on that day."""
    return _text_ids(co.churned_users(Warehouse(spark, tables_dir).accounts(), period))


def retained_users(spark: SparkSession, tables_dir: str, period: Period = TRAIN_PERIOD) -> DataFrame:
    """Long-standing players still active after the churn month, with a hashed anchor day."""
    return _text_ids(co.retained_users(Warehouse(spark, tables_dir).accounts(), period))


def cohort_labels(spark: SparkSession, tables_dir: str, period: Period = TRAIN_PERIOD) -> DataFrame:
    """Churned and retained players with label and anchor day."""
    return _text_ids(co.cohort_labels(Warehouse(spark, tables_dir).accounts(), period))


def daily_max_level(spark: SparkSession, tables_dir: str, period: Period = TRAIN_PERIOD) -> DataFrame:
    """Highest level per player and snapshot day of the churn month."""
    levels = co.daily_max_level(Warehouse(spark, tables_dir).level_snapshots(), period)
    return levels.select("snap_dt", F.col("user_id").cast("string").alias("user_id"), "level")


def level_at_anchor(spark: SparkSession, tables_dir: str, period: Period = TRAIN_PERIOD,
                    level_band=LEVEL_BAND) -> DataFrame:
    """Labelled players with their level on the anchor day, inside the level band."""
    wh = Warehouse(spark, tables_dir)
    cohort = co.cohort_labels(wh.accounts(), period)
    return _text_ids(co.level_at_anchor(cohort, wh.level_snapshots(), level_band, period))


def spend_to_anchor(spark: SparkSession, tables_dir: str, period: Period = TRAIN_PERIOD) -> DataFrame:
    """Spend up to the anchor day for labelled players who paid."""
    wh = Warehouse(spark, tables_dir)
    cohort = co.cohort_labels(wh.accounts(), period)
    return _text_ids(co.spend_to_anchor(cohort, wh.payment_txns(), period))


def spend_to_anchor_all(spark: SparkSession, tables_dir: str, period: Period = TRAIN_PERIOD) -> DataFrame:
    """Spend up to the anchor day for every labelled player, 0 for non-payers."""
    wh = Warehouse(spark, tables_dir)
    cohort = co.cohort_labels(wh.accounts(), period)
    return _text_ids(co.spend_to_anchor(cohort, wh.payment_txns(), period, payers_only=False))


def churn_sample(spark: SparkSession, tables_dir: str, period: Period = TRAIN_PERIOD,
                 level_band=LEVEL_BAND) -> DataFrame:
    """The labelled cohort with level and spend (bigint player ids; see ``churn_sample_table``)."""
    wh = Warehouse(spark, tables_dir)
    return co.churn_sample(wh.accounts(), wh.level_snapshots(), wh.payment_txns(), period, level_band)


def materialized_sample(spark: SparkSession, tables_dir: str, period: Period = TRAIN_PERIOD,
                        level_band=LEVEL_BAND) -> DataFrame:
    """The labelled cohort written once to the checkpoint folder, for jobs that read it several times."""
    ensure_checkpoint_dir(spark)
    return churn_sample(spark, tables_dir, period, level_band).checkpoint(eager=True)


def churn_sample_table(spark: SparkSession, tables_dir: str, period: Period = TRAIN_PERIOD,
                       level_band=LEVEL_BAND) -> DataFrame:
    """The labelled churn cohort as published."""
    return _text_ids(churn_sample(spark, tables_dir, period, level_band))


def latest_personal_record(spark: SparkSession, tables_dir: str, period: Period = TRAIN_PERIOD) -> DataFrame:
    """Each cohort player's latest personal record, ties kept."""
    wh = Warehouse(spark, tables_dir)
    sample = churn_sample(spark, tables_dir, period)
    latest = pr.latest_personal_record(wh.personal_records(), sample)
    return _text_ids(latest).withColumn("created", F.col("created").cast("timestamp"))


def birth_date_age(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Birth date and age of every personal record."""
    return pr.birth_date_age(Warehouse(spark, tables_dir).personal_records(), as_of)


def account_day_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day gaps and return flag of every game account."""
    return pr.account_day_gaps(Warehouse(spark, tables_dir).accounts())


def profile_table(spark: SparkSession, tables_dir: str, period: Period = TRAIN_PERIOD, as_of=AS_OF) -> DataFrame:
    """Static profile of every cohort player."""
    wh = Warehouse(spark, tables_dir)
    sample = materialized_sample(spark, tables_dir, period)
    return _text_ids(pr.profile_table(sample, wh.accounts(), wh.personal_records(), as_of))
