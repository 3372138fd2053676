import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from churnkit.operators import rollups as ro
from churnkit.operators.cohort import cohort_labels
from churnkit.sources.warehouse import RAW_SCHEMAS
from churnkit.streaming import jobs as sj
from churnkit.streaming.absences import PLAYER_ABSENCES_SQL, run_absence_stream
from churnkit.streaming.cohort import run_cohort_stream
from churnkit.streaming.rollups import run_abusers_stream, run_rollup_stream
from churnkit.plans import daily_jobs as dj

from conftest import assert_same_rows

T = dt.datetime
D = dt.date


def land(spark, folder, batches, table, first=0):
    for i, rows in enumerate(batches, start=first):
        spark.createDataFrame(rows, RAW_SCHEMAS[table]).coalesce(1).write.parquet(
            os.path.join(folder, f"arrival={i:03d}"))


def payment(txn, user, day, amount):
    return (txn, user, 10, T(day.year, day.month, day.day, 12), day, amount)


def test_replays_late_rows_and_restart(spark, scratch):
    source = os.path.join(scratch, "source")
    state = os.path.join(scratch, "state")
    first = [
        [payment(1, 7, D(2019, 6, 1), 5.0), payment(2, 7, D(2019, 6, 2), 1.0)],
        [payment(1, 7, D(2019, 6, 1), 5.0), payment(3, 8, D(2019, 6, 2), None)],
    ]
    land(spark, source, first, "payment_txns")
    run_rollup_stream(spark, "payments", source, state)
    # A later arrival: a replay across batches and a row for a day long past.
    land(spark, source, [[payment(2, 7, D(2019, 6, 2), 1.0), payment(4, 7, D(2019, 6, 1), 2.5)]],
         "payment_txns", first=2)
    got = run_rollup_stream(spark, "payments", source, state)
    rows = {(r["log_dt"], r["user_id"]): (r["pay_amt"], r["trans_amt"]) for r in got.collect()}
    assert rows == {(D(2019, 6, 1), "7"): (7.5, 2), (D(2019, 6, 2), "7"): (1.0, 1), (D(2019, 6, 2), "8"): (None, 1)}
    again = run_rollup_stream(spark, "payments", source, state)
    assert sorted(again.collect()) == sorted(got.collect())


def match_row(match, user, day):
    start = T(day.year, day.month, day.day, 10)
    return (match, user, 1, start, 60, 1, 1, True, False, "m", "g", start)


def complaint(cid, reporter, reported, day):
    return (cid, reporter, reported, None, "cheat", T(day.year, day.month, day.day, 12), None)


def test_abusers_stream_counts_in_either_order(spark, scratch):
    matches, complaints = os.path.join(scratch, "m"), os.path.join(scratch, "c")
    land(spark, matches, [[match_row(1, 10, D(2019, 6, 1)), match_row(1, 11, D(2019, 6, 1))],
                          [match_row(2, 10, D(2019, 6, 2)), match_row(2, 12, D(2019, 6, 2)),
                           match_row(2, 12, D(2019, 6, 2))]], "match_players")
    land(spark, complaints, [[complaint(1, 99, 12, D(2019, 6, 1))], [complaint(2, 98, 11, D(2019, 6, 5)),
                                                                       complaint(3, 10, 10, D(2019, 6, 5))]],
         "complaints")
    got = run_abusers_stream(spark, matches, complaints, os.path.join(scratch, "state"))
    rows = {(r["log_dt"], r["user_id"]): r["sess_with_abusers_amt"] for r in got.collect()}
    batch = ro.daily_abusers(spark.read.parquet(matches), spark.read.parquet(complaints))
    want = {(r["log_dt"], str(r["user_id"])): r["sess_with_abusers_amt"] for r in batch.collect()}
    assert rows == want == {(D(2019, 6, 1), "10"): 1, (D(2019, 6, 2), "10"): 1}


@pytest.mark.parametrize("name", ["payments", "reports", "logins", "pings", "sessions", "shop", "abusers"])
def test_stream_jobs_match_batch_sql(spark, sf0001, name):
    job = getattr(sj, f"stream_daily_{name}")
    assert_same_rows(job(spark, sf0001), getattr(dj, f"DAILY_{name.upper()}_SQL"), sf0001)


def test_late_cutoff_drops_only_late_sessions(spark, scratch):
    source = os.path.join(scratch, "s")

    def session(sid, user, login):
        return (sid, user, login, login, "quit", None, login)

    land(spark, source, [[session(1, 7, T(2019, 6, 10, 12))], [session(2, 7, T(2019, 6, 20, 12))],
                         [session(3, 7, T(2019, 6, 1, 12)), session(4, 7, T(2019, 6, 19, 12))]],
         "client_sessions")
    from churnkit.streaming.rollups import run_late_cutoff_logins

    got = run_late_cutoff_logins(spark, source, os.path.join(scratch, "state"), cutoff="2 days")
    days = {r["log_dt"]: r["session_amt"] for r in got.filter(F.col("user_id") == "7").collect()}
    assert D(2019, 6, 1) not in days
    assert days[D(2019, 6, 10)] == 1 and days[D(2019, 6, 20)] == 1 and days[D(2019, 6, 19)] == 1


@pytest.mark.parametrize("files_per_batch", [1, 2, 1000])
def test_late_cutoff_takes_files_in_order(spark, scratch, files_per_batch):
    table = os.path.join(scratch, "client_sessions.parquet")
    os.mkdir(table)
    # The last file is the largest and the first to be written; one of its sessions arrives 18 days late.
    for part, (first, n) in {2: (21, 3000), 0: (1, 1), 1: (11, 1)}.items():
        rows = [(part * 10_000 + k, k, T(2019, 6, first, 12), None, "quit", None, T(2019, 6, first, 12)) for k in range(n)]
        rows += [(99_999, 7, T(2019, 6, 3, 12), None, "quit", None, T(2019, 6, 21, 12))] * (part == 2)
        spark.createDataFrame(rows, RAW_SCHEMAS["client_sessions"]).toPandas().to_parquet(
            os.path.join(table, f"part-{part}.parquet"), coerce_timestamps="us")
        os.utime(os.path.join(table, f"part-{part}.parquet"), (10**9 - part * 10**6,) * 2)
    got = sj.stream_logins_late_cutoff(spark, scratch, os.path.join(scratch, "run"), files_per_batch=files_per_batch)
    days = {r["log_dt"]: r["n"] for r in got.groupBy("log_dt").agg(F.sum("session_amt").alias("n")).collect()}
    assert days == {D(2019, 6, 1): 1, D(2019, 6, 11): 1, D(2019, 6, 21): 3000}


def test_changelog_compaction_keeps_the_view(spark, scratch):
    from churnkit.streaming.sinks import ChangelogSink

    schema = "k int, v double"
    sink = ChangelogSink(spark, os.path.join(scratch, "log"), schema, keys=("k",), compact_every=3)
    batches = [[(1, 1.0), (2, 2.0)], [(1, 1.5)], [(3, 3.0)], [(2, 2.5)], [(1, 9.0), (4, 4.0)]]
    for batch_id, rows in enumerate(batches):
        sink.write(spark.createDataFrame(rows, schema), batch_id)
    assert os.path.isdir(os.path.join(scratch, "log", f"snapshot={2:012d}"))
    assert sorted(tuple(r) for r in sink.latest().collect()) == [(1, 9.0), (2, 2.5), (3, 3.0), (4, 4.0)]
    sink.write(spark.createDataFrame([(9, 0.0)], schema), 4)  # a replayed batch is stored once
    assert sorted(tuple(r) for r in sink.latest().collect()) == [(1, 9.0), (2, 2.5), (3, 3.0), (4, 4.0)]


def test_cohort_labels_are_withdrawn_and_survive_a_restart(spark, sf001, scratch):
    """Sessions arrive in another order, some twice, and the stream stops half way."""
    sessions = spark.read.schema(RAW_SCHEMAS["client_sessions"]).parquet(os.path.join(sf001, "client_sessions.parquet"))
    accounts = spark.read.schema(RAW_SCHEMAS["accounts"]).parquet(os.path.join(sf001, "accounts.parquet"))
    source, state = os.path.join(scratch, "sessions"), os.path.join(scratch, "state")
    early = F.col("login_ts") < F.lit(dt.datetime(2019, 10, 1))
    again = F.xxhash64("session_id") % 5 == 0
    sessions.where(early).repartition(2, "session_id").write.parquet(f"{source}/arrival=0")
    before = {r.user_id for r in run_cohort_stream(spark, source, accounts, state).where("is_churned = 1").collect()}
    sessions.where(~early | again).repartition(2, "session_id").write.parquet(f"{source}/arrival=1")
    found = run_cohort_stream(spark, source, accounts, state)
    last = sessions.groupBy("user_id").agg(F.max("login_ts").alias("login_last_ts"))
    want = cohort_labels(accounts.drop("login_last_ts").join(last, "user_id")).withColumn("user_id", F.col("user_id").cast("string"))
    assert sorted(map(tuple, found.select("user_id", "is_churned", "login_last_dt").collect())) == sorted(map(tuple, want.collect()))
    assert before - {r.user_id for r in found.where("is_churned = 1").collect()}  # came back, so the label is gone


def test_absences_change_with_late_logins_and_survive_a_restart(spark, sf0001, scratch):
    """Later sessions arrive first, some twice, and the stream stops half way."""
    assert_same_rows(sj.stream_player_absences(spark, sf0001), PLAYER_ABSENCES_SQL, sf0001)
    sessions = spark.read.schema(RAW_SCHEMAS["client_sessions"]).parquet(os.path.join(sf0001, "client_sessions.parquet"))
    source, state = os.path.join(scratch, "sessions"), os.path.join(scratch, "state")
    first = (F.xxhash64("session_id") % 3 == 0) | (F.col("login_ts") >= F.lit(dt.datetime(2019, 11, 1)))
    again = F.xxhash64("session_id") % 5 == 0
    sessions.where(first).repartition(2, "session_id").write.parquet(f"{source}/arrival=0")
    before = set(map(tuple, run_absence_stream(spark, source, state).collect()))
    sessions.where(~first | again).repartition(2, "session_id").write.parquet(f"{source}/arrival=1")
    found = run_absence_stream(spark, source, state)
    assert_same_rows(found, PLAYER_ABSENCES_SQL, sf0001)
    assert before - set(map(tuple, found.collect()))  # refuted by sessions that came late


def test_absence_is_longer_than_thirty_days(spark, scratch):
    source = os.path.join(scratch, "s")
    logins = [(1, D(2019, 6, 1)), (1, D(2019, 7, 1)), (2, D(2019, 6, 1)), (2, D(2019, 7, 2)), (3, D(2019, 6, 1))]
    land(spark, source, [[(k, user, dt.datetime.combine(day, dt.time(12)), None, "quit", None, dt.datetime.combine(day, dt.time(12)))]
                         for k, (user, day) in enumerate(logins)], "client_sessions")
    found = run_absence_stream(spark, source, os.path.join(scratch, "state"))
    assert sorted(map(tuple, found.collect())) == [("2", D(2019, 6, 1), D(2019, 7, 2)), ("3", D(2019, 6, 1), None)]


def test_abusers_stream_with_a_player_in_every_match_and_a_restart(spark, scratch):
    """Player 0 watches every match and is reported only after the restart."""
    matches, complaints, state = (os.path.join(scratch, name) for name in ("m", "c", "state"))
    rows = [match_row(m, p, D(2019, 6, 1 + m % 5)) for m in range(40) for p in (0, m % 7 + 1, m % 3 + 10)]
    land(spark, matches, [rows[60:], rows[:70]], "match_players")
    land(spark, complaints, [[complaint(1, 99, 3, D(2019, 6, 1))]], "complaints")
    run_abusers_stream(spark, matches, complaints, state)
    land(spark, os.path.join(complaints, "late"), [[complaint(2, 99, 0, D(2019, 6, 9))]], "complaints")
    found = run_abusers_stream(spark, matches, complaints, state)
    read = {name: spark.read.schema(RAW_SCHEMAS[name]).option("recursiveFileLookup", "true").parquet(path)
            for name, path in (("match_players", matches), ("complaints", complaints))}
    want = ro.daily_abusers(read["match_players"], read["complaints"])
    assert {(r.log_dt, r.user_id): r.sess_with_abusers_amt for r in found.collect()} == {
        (r.log_dt, str(r.user_id)): r.sess_with_abusers_amt for r in want.collect()}
