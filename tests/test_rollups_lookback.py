import datetime as dt

import pytest

from churnkit.operators import rollups as ro
from churnkit.operators.lookback import lookback_days, lookback_means
from churnkit.params import TRAIN_PERIOD, WINDOWS, Period
from churnkit.plans import daily_jobs as dj
from churnkit.sources.warehouse import RAW_SCHEMAS

from conftest import assert_same_rows, scale_dir

T = dt.datetime
D = dt.date

NAMES = ("payments", "reports", "abusers", "logins", "pings", "sessions", "shop")


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_tables_match_sql(spark, name, scale):
    tables = scale_dir(scale)
    job = getattr(dj, f"daily_{name}_table")
    assert_same_rows(job(spark, tables), getattr(dj, f"DAILY_{name.upper()}_SQL"), tables)


@pytest.mark.parametrize("name", NAMES)
def test_lookback_means_match_sql(spark, name, sf001):
    job = getattr(dj, f"lookback_{name}_means")
    assert_same_rows(job(spark, sf001), getattr(dj, f"LOOKBACK_{name.upper()}_MEANS_SQL"), sf001)


def test_cohort_payment_lookback_matches_sql(spark, sf001):
    assert_same_rows(dj.cohort_payment_lookback(spark, sf001), dj.COHORT_PAYMENT_LOOKBACK_SQL, sf001)


def test_lookback_windows_golden(spark):
    cohort = spark.createDataFrame([(1, D(2019, 9, 20)), (2, D(2019, 9, 20))], "user_id bigint, login_last_dt date")
    daily = spark.createDataFrame([
        (1, D(2019, 9, 21), 999.0, 9), (1, D(2019, 9, 20), 10.0, 1), (1, D(2019, 9, 18), 20.0, 2),
        (1, D(2019, 9, 17), None, 1), (1, D(2019, 9, 11), 40.0, 3), (1, D(2019, 8, 21), 7.0, 1),
        (1, D(2019, 8, 20), 500.0, 5), (3, D(2019, 9, 20), 1.0, 1),
    ], "user_id bigint, log_dt date, pay_amt double, trans_amt int")
    got = {r["user_id"]: r for r in lookback_means(cohort, daily, ("pay_amt", "trans_amt"), WINDOWS).collect()}
    assert set(got) == {1, 2}
    assert [got[1][f"pay_amt_{i}"] for i in range(1, 6)] == [15.0, 40.0, None, None, 7.0]
    assert [got[1][f"trans_amt_{i}"] for i in range(1, 6)] == [1.5, 2.0, None, None, 1.0]
    assert all(got[2][f"pay_amt_{i}"] is None for i in range(1, 6))


def test_lookback_days_cover_every_window():
    days = lookback_days(TRAIN_PERIOD, WINDOWS)
    assert days.start == D(2019, 8, 2) and days.end == D(2019, 10, 1)


def test_abusers_counts_other_reported_participants(spark):
    matches = spark.createDataFrame([
        (100, 1, 1, T(2019, 6, 1, 10), 60, 1, 1, True, False, "m", "g", T(2019, 6, 1, 11)),
        (100, 2, 2, T(2019, 6, 1, 10), 60, 1, 1, False, False, "m", "g", T(2019, 6, 1, 11)),
        (100, 2, 2, T(2019, 6, 1, 10), 30, 0, 1, False, True, "m", "g", T(2019, 6, 1, 11)),
        (101, 1, 1, T(2019, 6, 2, 10), 60, 1, 1, True, False, "m", "g", T(2019, 6, 2, 11)),
        (101, 3, 2, T(2019, 6, 2, 10), 60, 1, 1, True, False, "m", "g", T(2019, 6, 2, 11)),
        (102, 4, 1, T(2019, 6, 3, 10), 60, 1, 1, True, False, "m", "g", T(2019, 6, 3, 11)),
        (102, 2, 1, T(2019, 6, 3, 10), 60, 1, 1, True, False, "m", "g", T(2019, 6, 3, 11)),
        (102, 5, 2, T(2019, 6, 3, 10), 60, 1, 1, True, False, "m", "g", T(2019, 6, 3, 11)),
    ], RAW_SCHEMAS["match_players"])
    complaints = spark.createDataFrame([
        (1, 9, 2, None, "cheat", T(2019, 12, 1), None),
        (2, 3, 3, None, "cheat", T(2019, 6, 1), None),  # a self-report does not make 3 reported
        (3, 8, 5, None, "abuse", T(2019, 6, 1), None),
    ], RAW_SCHEMAS["complaints"])
    got = {(r["log_dt"], r["user_id"]): r["sess_with_abusers_amt"]
           for r in ro.daily_abusers(matches, complaints).collect()}
    assert got == {(D(2019, 6, 1), 1): 1, (D(2019, 6, 3), 4): 1, (D(2019, 6, 3), 2): 1, (D(2019, 6, 3), 5): 1}


def test_abusers_of_some_days_and_players(spark):
    def row(match, player, ts):
        return (match, player, 1, ts, 60, 1, 1, True, False, "m", "g", ts)

    late, early = T(2019, 6, 2, 0), T(2019, 6, 1, 23)
    matches = spark.createDataFrame([
        row(1, 1, late), row(1, 3, late), row(1, 2, early),  # the reported player's row lies on the day before
        row(2, 1, early), row(2, 2, early),
    ], RAW_SCHEMAS["match_players"])
    complaints = spark.createDataFrame([(1, 9, 2, None, "cheat", late, None)], RAW_SCHEMAS["complaints"])
    day = Period(D(2019, 6, 2), D(2019, 6, 3))
    found = ro.daily_abusers(matches, complaints, day).collect()
    assert sorted((r["user_id"], r["sess_with_abusers_amt"]) for r in found) == [(1, 1), (3, 1)]
    players = spark.createDataFrame([(3,)], "user_id bigint")
    assert [r["user_id"] for r in ro.daily_abusers(matches, complaints, day, players).collect()] == [3]


def test_sessions_rates_and_kd(spark):
    rows = [
        (1, 7, 1, T(2019, 6, 1, 10), 100, 3, 0, None, False, "m", "g", T(2019, 6, 1, 11)),
        (1, 7, 1, T(2019, 6, 1, 10), 100, 3, 0, None, False, "m", "g", T(2019, 6, 1, 11)),
        (2, 7, 1, T(2019, 6, 1, 12), 50, None, None, True, True, "m", "g", T(2019, 6, 1, 13)),
    ]
    got = ro.daily_sessions(spark.createDataFrame(rows, RAW_SCHEMAS["match_players"])).collect()[0]
    assert got["kd"] is None and got["win_rate"] == 1.0 and got["leavings_rate"] == 0.5
    assert got["session_player"] == 150.0


def test_pings_keep_errors_and_skip_empty(spark):
    rows = [
        (1, 7, T(2019, 6, 1, 1), ["a", "b"], [40, None], T(2019, 6, 1, 1)),
        (1, 7, T(2019, 6, 1, 1), ["a", "b"], [40, None], T(2019, 6, 1, 1)),
        (2, 7, T(2019, 6, 1, 2), ["a"], [-1], T(2019, 6, 1, 2)),
        (3, 7, T(2019, 6, 1, 3), [], [], T(2019, 6, 1, 3)),
        (4, 7, T(2019, 6, 1, 4), None, None, T(2019, 6, 1, 4)),
        (5, 7, T(2019, 6, 1, 5), ["a"], [None], T(2019, 6, 1, 5)),
    ]
    got = ro.daily_pings(spark.createDataFrame(rows, RAW_SCHEMAS["ping_samples"])).collect()
    assert len(got) == 1 and got[0]["avg_min_ping"] == 19.5


def test_shop_currency_normalised(spark):
    rows = [
        (1, 7, T(2019, 6, 1, 1), "s", 1, "Silver ", 10),
        (2, 7, T(2019, 6, 1, 2), "s", 1, "GOLD", 3),
        (3, 7, T(2019, 6, 1, 3), "s", 1, "event_token", 99),
        (4, 7, T(2019, 6, 1, 4), "s", 1, None, 99),
        (5, 8, T(2019, 6, 1, 4), "s", 1, "gold", 0),
        (6, 9, T(2019, 6, 1, 4), "s", 1, "event_token", 5),
    ]
    got = {r["user_id"]: (r["silver_spent"], r["gold_spent"]) for r in
           ro.daily_shop(spark.createDataFrame(rows, RAW_SCHEMAS["shop_purchases"])).collect()}
    assert got == {7: (10, 3), 8: (0, 0)}


def test_sessions_shuffle_match_rows_once(spark):
    rows = spark.createDataFrame([], RAW_SCHEMAS["match_players"])
    plan = ro.daily_sessions(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_a_value_is_collected_once_whatever_the_number_of_windows(spark):
    cohort = spark.createDataFrame([], "user_id long, login_last_dt date")
    daily = spark.createDataFrame([], "user_id long, log_dt date, kd double")

    def collected(windows):
        return lookback_means(cohort, daily, ["kd"], windows)._jdf.queryExecution().executedPlan().toString().count("collect_list(")

    assert collected(WINDOWS) == collected(WINDOWS[:1]) > 0


def test_days_count_in_every_window_they_lie_in(spark):
    cohort = spark.createDataFrame([(1, D(2019, 9, 30)), (2, D(2019, 9, 30))], "user_id long, login_last_dt date")
    days = [(1, D(2019, 9, 30), 1.0, 2), (1, D(2019, 9, 29), 2.0, None), (1, D(2019, 9, 27), 9.0, 5), (1, D(2019, 9, 26), 4.0, 6), (2, D(2019, 9, 27), 1.0, 1)]
    daily = spark.createDataFrame(days, "user_id long, log_dt date, a double, b int")
    found = lookback_means(cohort, daily, ["a", "b"], ((1, 2), (2, 3), (5, 6)))
    assert found.columns == ["user_id", "a_1", "a_2", "a_3", "b_1", "b_2", "b_3"]
    assert sorted(map(tuple, found.collect())) == [(1, 1.5, 2.0, 4.0, 2.0, None, 6.0), (2, *[None] * 6)]
