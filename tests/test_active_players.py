"""Players who are active now: only what is known on the day counts."""

import datetime as dt
import os
import threading
from churnkit.plans import active_players as ap
from conftest import RAW_TABLES, as_multiset, duck_rows
from pyspark.sql import functions as F

ACTIVE_SQL = """
WITH last AS (
  SELECT user_id, max(login_ts)::DATE AS login_last_dt FROM client_sessions
  WHERE login_ts >= DATE '2019-10-01' - 30 AND login_ts < DATE '2019-10-01' GROUP BY user_id
), levels AS (SELECT snap_dt, user_id, max(level) AS level FROM level_snapshots GROUP BY ALL),
paid AS (
  SELECT user_id, sum(pay_amt::DECIMAL(38, 10))::DOUBLE AS paid
  FROM (SELECT DISTINCT txn_id, global_user_id AS user_id, log_dt, pay_amt FROM payment_txns WHERE project_id IN (10, 20, 30)) p
  JOIN last USING (user_id) WHERE log_dt <= login_last_dt GROUP BY user_id
)
SELECT last.user_id, login_last_dt, level, coalesce(paid, 0)
FROM last JOIN accounts ON accounts.user_id = last.user_id LEFT JOIN levels ON levels.user_id = last.user_id AND snap_dt = login_last_dt LEFT JOIN paid ON paid.user_id = last.user_id
WHERE project_id = 1234
"""


def test_active_players_equal_their_sql(spark, sf001):
    found = ap.active_players(ap.WarehouseAsOf(spark, sf001, ap.TODAY))
    assert as_multiset(map(tuple, found.collect())) == as_multiset(duck_rows(ACTIVE_SQL, sf001))


def test_later_rows_change_nothing(spark, sf001, scratch):
    """Every table gets copies of its rows, dated half a year later and with other values."""
    now = ap.WarehouseAsOf(spark, sf001, ap.TODAY)
    paths = {}
    for name in (t for t in RAW_TABLES if not t.startswith("export_")):
        rows = ap.Warehouse(spark, sf001).table(name)
        if name == "accounts":
            late = [F.when(F.col(c) >= ap.TODAY, F.col(c) + F.expr("INTERVAL 9 DAYS")).otherwise(F.col(c)).alias(c) if kind == "timestamp_ntz" else c
                    for c, kind in rows.dtypes]
            rows = rows.select(*late)
        else:
            date = ap.DATED_BY[name]
            later = rows.where(F.col(date) >= dt.date(2019, 9, 1)).withColumn(date, (F.col(date) + F.expr("INTERVAL 180 DAYS")).cast(rows.schema[date].dataType))
            first = next(c for c in rows.columns if c.endswith("_id") and "user" not in c) if name != "level_snapshots" else "level"
            rows = rows.unionByName(later.withColumn(first, (F.col(first) + 1_000_000_007).cast(rows.schema[first].dataType) if first != "level" else F.lit(77)))
        paths[name] = os.path.join(scratch, name)
        rows.write.parquet(paths[name])
    then = ap.WarehouseAsOf(spark, sf001, ap.TODAY, paths)
    assert as_multiset(map(tuple, ap.active_matrix(now).collect())) == as_multiset(map(tuple, ap.active_matrix(then).collect()))


def test_the_model_is_trained_while_players_are_gathered(spark, monkeypatch):
    together = threading.Barrier(2)  # fails unless both have begun
    monkeypatch.setattr(ap, "model_and_holdout", lambda *_: (together.wait(60) >= 0 and "model", None))
    monkeypatch.setattr(ap, "clean_active_players", lambda *_: together.wait(60) >= 0 and "players")
    assert ap.model_and_active_players(spark, "tables", ap.TODAY, "store") == ("model", "players")
