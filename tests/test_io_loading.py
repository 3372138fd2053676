import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from churnkit.plans import daily_jobs as dj
from churnkit.plans import loading as ld
from churnkit.sources.delimited import read_delimited, write_delimited
from churnkit.sources import store as store_module
from churnkit.sources.store import TableStore
from churnkit.sources.warehouse import RAW_SCHEMAS

from conftest import assert_same_rows, duck_rows


def test_null_tokens(spark, scratch):
    path = os.path.join(scratch, "payments.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("log_dt;user_id;pay_amt;trans_amt\n")
        for token in ["\\N", "None", "", "1.5", "NA", "NaN"]:
            f.write(f"2019-01-01;0042;{token};1\n")
    rows = read_delimited(spark, path, ld.TABLE_SCHEMAS["payments"]).collect()
    assert [r["pay_amt"] for r in rows] == [None, None, None, 1.5, None, None]
    assert {r["user_id"] for r in rows} == {"0042"}


def test_unparsable_field_fails(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("log_dt;user_id;pay_amt;trans_amt\n2019-13-01;1;2.0;1\n")
    with pytest.raises(Exception):
        read_delimited(spark, path, ld.TABLE_SCHEMAS["payments"]).collect()


def test_text_round_trip_keeps_values(spark, scratch):
    schema = "user_id string, d date, x double, g string"
    # Made-up rows: text with separators, quotes, line breaks, padding and empty text.
    rows = [("1", dt.date(2019, 1, 2), 0.1 + 0.2, "a;b\"c\nd"), ("2", None, None, ""), ("3", dt.date(2019, 1, 3),
                                                                                      1e-300, " M ")]
    df = spark.createDataFrame(rows, schema)
    write_delimited(df, os.path.join(scratch, "t"), null_value="")
    back = read_delimited(spark, os.path.join(scratch, "t"), schema, null_tokens=(), multi_line=True)
    assert sorted(back.collect(), key=lambda r: r["user_id"]) == sorted(df.collect(), key=lambda r: r["user_id"])


def test_store_ignores_uncommitted_versions(spark, scratch):
    store = TableStore(spark, scratch)
    store.create_if_absent("t", "a int")
    store.replace("t", spark.createDataFrame([(1,), (2,)], "a int"), "a int")
    os.makedirs(os.path.join(scratch, "t", "v00009"))
    with open(os.path.join(scratch, "t", "v00009", "part-0.parquet"), "w") as f:
        f.write("half written")
    assert sorted(r["a"] for r in store.read("t").collect()) == [1, 2]
    store.replace("t", spark.createDataFrame([(3,)], "a int"), "a int")
    assert [r["a"] for r in store.read("t").collect()] == [3]


def test_load_rerun_stop_and_resume(spark, sf001, scratch):
    first = {r["table_name"]: (r["position"], r["rows"], r["users"])
             for r in ld.load_churn_tables(spark, sf001, scratch).collect()}
    assert list(first) == list(ld.TABLE_ORDER)
    again = ld.reload_without_duplicates(spark, sf001, scratch, first_run_stops_before="logins")
    assert {r["table_name"]: (r["position"], r["rows"], r["users"]) for r in again.collect()} == first
    resumed = ld.resume_churn_load(spark, sf001, "pings", scratch)
    assert [r["table_name"] for r in resumed.collect()] == ["pings", "sessions", "shop"]
    assert_same_rows(TableStore(spark, scratch).read("payments"), dj.DAILY_PAYMENTS_SQL, sf001)
    audit = {r["table_name"]: r for r in ld.load_audit(spark, sf001, scratch).collect()}
    approx = {r["table_name"]: r for r in ld.approx_load_audit(spark, sf001, scratch).collect()}
    for name, row in audit.items():
        assert approx[name]["rows"] == row["rows"]
        assert abs(approx[name]["users"] - row["users"]) <= 0.1 * row["users"]
        assert approx[name]["users"] <= row["rows"]


def test_export_and_read_back(spark, sf001, scratch):
    exported = {r["table_name"]: r["rows"] for r in ld.export_churn_csv(spark, sf001, scratch).collect()}
    store = TableStore(spark, scratch)
    assert exported == {n: store.read(n).count() for n in ld.TABLE_ORDER}
    back = ld.read_exported_csv(spark, sf001, store_root=scratch)
    assert_same_rows(back, dj.DAILY_PAYMENTS_SQL, sf001)


def test_refresh_replaces_only_the_range(spark, sf001, scratch):
    ld.load_churn_tables(spark, sf001, scratch)
    store = TableStore(spark, scratch)
    before = {r["log_dt"]: r for r in store.read("logins").groupBy("log_dt").count().collect()}
    refresh = ld.Period(dt.date(2019, 12, 25), dt.date(2020, 1, 1))
    counts = ld.refresh_daily_range(spark, sf001, refresh, scratch).collect()
    assert all(refresh.start <= r["log_dt"] < refresh.end for r in counts)
    after = {r["log_dt"]: r for r in store.read("logins").groupBy("log_dt").count().collect()}
    assert before == after
    want = duck_rows(f"SELECT count(*) FROM ({dj.DAILY_LOGINS_SQL}) WHERE log_dt >= DATE '2019-12-25'", sf001)
    assert sum(r["rows"] for r in counts if r["table_name"] == "logins") == want[0][0]


def test_refresh_shows_late_rows_of_the_range_only(spark, sf001, scratch, monkeypatch):
    """Two complaints, made up here, arrive after the load: one inside the range and one before it."""
    tables, root = f"{scratch}/tables", f"{scratch}/store"
    for name in RAW_SCHEMAS:
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    ld.load_churn_tables(spark, tables, root)
    store, schema = TableStore(spark, root), ld.TABLE_SCHEMAS["reports"]
    before = set(map(tuple, store.read("reports", schema).collect()))
    old = {path: os.path.getmtime(path) for path in glob.glob(f"{root}/reports/**/*.parquet", recursive=True)}
    days = [dt.datetime(2019, 12, 26, 9), dt.datetime(2019, 12, 20, 9)]
    late = [(10**15 + k, 5, 6, None, "spam", day, None) for k, day in enumerate(days)]
    spark.createDataFrame(late, RAW_SCHEMAS["complaints"]).write.mode("append").parquet(f"{tables}/complaints.parquet")
    refresh = ld.Period(dt.date(2019, 12, 25), dt.date(2020, 1, 1))
    for _ in range(2):  # the second time the table is written as a whole
        ld.refresh_daily_range(spark, tables, refresh, root).collect()
        assert set(map(tuple, store.read("reports", schema).collect())) - before == {(dt.date(2019, 12, 26), "5", 1)}
        assert before <= set(map(tuple, store.read("reports", schema).collect()))
        assert {path: os.path.getmtime(path) for path in old} == old
        monkeypatch.setattr(store_module, "MOST_DAY_VERSIONS", 0)


def test_single_tables_replace_and_return_stored_rows(spark, sf001, scratch):
    for _ in range(2):
        rows = ld.load_payments(spark, sf001, f"{scratch}/store")
    assert_same_rows(rows, dj.DAILY_PAYMENTS_SQL, sf001)


def test_current_period_loads_chosen_tables_only(spark, sf001, scratch):
    root, day = f"{scratch}/store", dt.date(2019, 12, 31)
    first = ld.load_current_period(spark, sf001, day, ("sample", "reports"), root).collect()
    assert [(r.table_name, r.position) for r in first] == [("sample", 1), ("reports", 4)]
    again = ld.load_current_period(spark, sf001, day, ("profiles",), root).collect()
    assert again[0].users == first[0].users
    store = TableStore(spark, root)
    assert store.read("reports").agg(F.max("log_dt")).first()[0] < dt.date(2019, 12, 1)
    assert not store.exists("shop")
