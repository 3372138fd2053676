from churnkit.plans import monitoring as mo

from conftest import assert_same_rows


def test_churn_rate_by_level_band_matches_sql(spark, sf001):
    assert_same_rows(mo.churn_rate_by_level_band(spark, sf001), mo.CHURN_RATE_BY_LEVEL_BAND_SQL, sf001)


def test_retention_by_cohort_matches_sql(spark, sf001):
    assert_same_rows(mo.retention_by_cohort(spark, sf001), mo.RETENTION_BY_COHORT_SQL, sf001)


def test_feature_summary(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, None)], "a double, b double")
    got = {r["feature"]: (r["mean"], r["deviation"]) for r in mo.feature_summary(df, ["a", "b"]).collect()}
    assert got == {"a": (2.0, 1.0), "b": (5.0, 0.0)}


def test_window_map_round_trip(spark):
    from churnkit.plans.matrix import all_window_names, from_window_map, window_map
    from churnkit.operators.profiles import PROFILE_COLUMNS

    names = all_window_names()
    cols = ["user_id", "is_churned", "level", "donate_total", *names, *PROFILE_COLUMNS]
    row = ["7", 1, 3, 1.5, *[float(i) if i % 3 else None for i in range(len(names))], 30, "M", 1, 2, 0, 1]
    schema = ("user_id string, is_churned int, level int, donate_total double, "
              + ", ".join(f"{n} double" for n in names)
              + ", age int, gender string, days_between_reg_fl int, days_between_fl_df int, "
                "has_return_date int, has_phone_number int")
    wide = spark.createDataFrame([tuple(row)], schema)
    back = from_window_map(window_map(wide))
    assert back.columns == cols
    assert back.first() == wide.first()
