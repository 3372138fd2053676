import datetime as dt

import pytest

from churnkit.operators import cohort as co
from churnkit.operators import profiles as pr
from churnkit.plans import cohort_jobs as cj
from churnkit.sources.warehouse import RAW_SCHEMAS

from conftest import assert_same_rows

T = dt.datetime
D = dt.date


def accounts(spark, rows):
    full = [(u, p, reg, first, last, ret, don, "RU") for (u, p, reg, first, last, ret, don) in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS["accounts"])


def test_cohort_boundaries(spark):
    rows = [
        (1, 1234, None, T(2019, 1, 1), T(2019, 9, 1), None, None),
        (2, 1234, None, T(2019, 1, 1), T(2019, 9, 30, 23, 59), None, None),
        (3, 1234, None, T(2019, 1, 1), T(2019, 10, 1), None, None),
        (4, 1234, None, T(2019, 8, 1), T(2019, 11, 1), None, None),
        (5, 1234, None, T(2019, 8, 2), T(2019, 11, 1), None, None),
        (6, 1234, None, T(2019, 1, 1), T(2019, 10, 31), None, None),
        (7, 1001, None, T(2019, 1, 1), T(2019, 9, 5), None, None),
        (8, 1234, None, None, None, None, None),
    ]
    got = {r["user_id"]: r for r in co.cohort_labels(accounts(spark, rows)).collect()}
    assert set(got) == {1, 2, 4}
    assert got[1]["is_churned"] == 1 and got[1]["login_last_dt"] == D(2019, 9, 1)
    assert got[2]["login_last_dt"] == D(2019, 9, 30)
    assert got[4]["is_churned"] == 0
    assert D(2019, 9, 1) <= got[4]["login_last_dt"] <= D(2019, 9, 30)


def test_retained_anchor_matches_hash_rule(spark):
    import hashlib

    rows = [(uid, 1234, None, T(2018, 1, 1), T(2020, 1, 1), None, None) for uid in range(100, 160)]
    got = co.retained_users(accounts(spark, rows)).collect()
    for r in got:
        u = int(hashlib.md5(f"42:anchor:{r['user_id']}".encode()).hexdigest()[:8], 16) / 2 ** 32
        import math

        assert r["login_last_dt"] == D(2019, 9, 1) + dt.timedelta(days=math.floor(29 * u + 0.5))


def test_level_and_spend_at_anchor(spark):
    acc = accounts(spark, [
        (1, 1234, None, T(2019, 1, 1), T(2019, 9, 1, 10), None, None),
        (2, 1234, None, T(2019, 1, 1), T(2019, 9, 30), None, None),
    ])
    snaps = spark.createDataFrame([
        (D(2019, 9, 1), 1, 3), (D(2019, 9, 1), 1, 4), (D(2019, 9, 1), 1, None), (D(2019, 8, 31), 1, 50),
        (D(2019, 9, 30), 2, 10),
    ], RAW_SCHEMAS["level_snapshots"])
    pays = spark.createDataFrame([
        (11, 1, 10, T(2019, 8, 31), D(2019, 8, 31), 10.0),
        (12, 1, 20, T(2019, 9, 1), D(2019, 9, 1), 5.0),
        (12, 1, 20, T(2019, 9, 1), D(2019, 9, 1), 5.0),  # replayed row
        (13, 1, 30, T(2019, 9, 2), D(2019, 9, 2), 99.0),
        (14, 1, 40, T(2019, 8, 1), D(2019, 8, 1), 1000.0),  # channel 40 does not count
    ], RAW_SCHEMAS["payment_txns"])
    sample = {r["user_id"]: r for r in co.churn_sample(acc, snaps, pays).collect()}
    assert set(sample) == {1}
    assert sample[1]["level"] == 4
    assert sample[1]["donate_total"] == 15.0
    everyone = {r["user_id"]: r["donate_total"] for r in
                co.spend_to_anchor(co.cohort_labels(acc), pays, payers_only=False).collect()}
    assert everyone == {1: 15.0, 2: 0.0}


def test_profile_rules(spark):
    acc = accounts(spark, [
        (1, 1234, T(2019, 1, 5), T(2019, 1, 3), T(2019, 9, 1), T(2019, 5, 1), None),
        (2, 1234, None, T(2019, 1, 3), T(2019, 9, 1), None, T(2019, 2, 1)),
        (3, 1234, T(2019, 1, 1), T(2019, 1, 2), T(2019, 9, 1), None, None),
    ])
    records = spark.createDataFrame([
        (1, 1, "19891105", "M", "", T(2019, 1, 1)),
        (2, 2, "20190230", " f", None, T(2019, 1, 1)),
        (3, 2, "19900101", "F", "123", T(2018, 1, 1)),
        (4, 3, "00000000", "X", "1", T(2019, 3, 1)),
        (5, 3, "19800101", "M", "", T(2019, 3, 1)),
    ], RAW_SCHEMAS["personal_records"])
    players = spark.createDataFrame([(1,), (2,), (3,)], "user_id bigint")
    rows = pr.profile_table(players, acc, records).collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r["user_id"], []).append(r)
    assert len(by_user[3]) == 2
    one = by_user[1][0]
    assert one["age"] == 30 and one["has_phone_number"] == 0 and one["has_return_date"] == 1
    assert one["days_between_reg_fl"] == -2 and one["days_between_fl_df"] == -1
    two = by_user[2][0]
    assert two["age"] is None and two["gender"] == " f" and two["has_phone_number"] == 1
    assert two["days_between_reg_fl"] == -1 and two["days_between_fl_df"] == 29


@pytest.mark.parametrize("name,sql", [
    ("churned_users", cj.CHURNED_USERS_SQL),
    ("retained_users", cj.RETAINED_USERS_SQL),
    ("cohort_labels", cj.COHORT_LABELS_SQL),
    ("daily_max_level", cj.DAILY_MAX_LEVEL_SQL),
    ("level_at_anchor", cj.LEVEL_AT_ANCHOR_SQL),
    ("spend_to_anchor", cj.SPEND_TO_ANCHOR_SQL),
    ("spend_to_anchor_all", cj.SPEND_TO_ANCHOR_ALL_SQL),
    ("churn_sample_table", cj.CHURN_SAMPLE_SQL),
    ("latest_personal_record", cj.LATEST_PERSONAL_RECORD_SQL),
    ("birth_date_age", cj.BIRTH_DATE_AGE_SQL),
    ("account_day_gaps", cj.ACCOUNT_DAY_GAPS_SQL),
    ("profile_table", cj.PROFILE_TABLE_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, name, sql, scale):
    from conftest import scale_dir

    tables = scale_dir(scale)
    assert_same_rows(getattr(cj, name)(spark, tables), sql, tables)
