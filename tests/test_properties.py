import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnkit.operators import rollups as ro
from churnkit.operators.lookback import lookback_means
from churnkit.params import WINDOWS
from churnkit.sources.warehouse import RAW_SCHEMAS

D = dt.date
T = dt.datetime

day_offsets = st.integers(min_value=-5, max_value=40)
amounts = st.one_of(st.none(), st.floats(min_value=-50, max_value=500, allow_nan=False).map(lambda x: round(x, 2)))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), day_offsets, amounts), min_size=1, max_size=40),
       st.integers(1, 6))
def test_daily_payments_do_not_depend_on_partitioning(spark, rows, parts):
    base = D(2019, 6, 1)
    data = [(i + 1, user, 10, T(2019, 6, 1), base + dt.timedelta(days=off % 20), amt)
            for i, (user, off, amt) in enumerate(rows)]
    data += data[::3]  # replayed transactions arrive again as exact copies
    df = spark.createDataFrame(data, RAW_SCHEMAS["payment_txns"])
    one = sorted(ro.daily_payments(df.coalesce(1)).collect())
    many = sorted(ro.daily_payments(df.repartition(parts)).collect())
    assert one == many


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(day_offsets, amounts), min_size=1, max_size=30),
       st.lists(st.tuples(st.integers(-30, 0), amounts), min_size=1, max_size=10))
def test_activity_after_the_anchor_changes_no_feature(spark, before, after):
    anchor = D(2019, 9, 20)
    cohort = spark.createDataFrame([(1, anchor)], "user_id bigint, login_last_dt date")

    def daily(rows):
        seen = {}
        for off, amt in rows:
            seen[anchor - dt.timedelta(days=off)] = amt
        return [(1, day, amt, 1) for day, amt in seen.items()]

    schema = "user_id bigint, log_dt date, pay_amt double, trans_amt int"
    plain = daily([(off, amt) for off, amt in before if off >= 0])
    later = daily([(off - 1, amt) for off, amt in after])
    extra_days = {r[1] for r in plain}
    later = [r for r in later if r[1] not in extra_days]
    a = lookback_means(cohort, spark.createDataFrame(plain, schema), ("pay_amt", "trans_amt"), WINDOWS).collect()
    b = lookback_means(cohort, spark.createDataFrame(plain + later, schema), ("pay_amt", "trans_amt"),
                       WINDOWS).collect()
    assert a == b


def test_window_means_ignore_row_order(spark):
    cohort = spark.createDataFrame([(1, D(2019, 9, 20))], "user_id bigint, login_last_dt date")
    values = [0.1, 0.7, 1e16, -1e16, 0.3, 2.2, 0.05]
    rows = [(1, D(2019, 9, 20) - dt.timedelta(days=3 + i), v, 1) for i, v in enumerate(values)]
    schema = "user_id bigint, log_dt date, pay_amt double, trans_amt int"
    first = lookback_means(cohort, spark.createDataFrame(rows, schema).repartition(1), ("pay_amt",)).first()
    for parts in (2, 3, 7):
        shuffled = spark.createDataFrame(list(reversed(rows)), schema).repartition(parts, F.col("log_dt"))
        assert lookback_means(cohort, shuffled, ("pay_amt",)).first() == first
