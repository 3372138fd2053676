"""Jobs over the feature matrix: build and write it, clean it, split it, rebalance it, score stand-ins.

The raw matrix is built as one lazy plan, written as delimited text with its
header and key (the exchange format of the feature builder), and read back; that
file publishes the matrix and cuts the plan's lineage before the statistics and
repairs read it several times.  Every job computes its matrix from the raw tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.columns import unit_hash
from churnkit.operators import cleaning as cl
from churnkit.operators import evaluation as ev
from churnkit.operators import sampling as sm
from churnkit.operators.cohort import churn_sample as churn_sample_op
from churnkit.operators.scaling import fit_standardizer
from churnkit.params import CHURN_THRESHOLD, MODEL_FEATURES, SCORE_PERIOD, SEED, TRAIN_PERIOD, WINDOWS, Period
from churnkit.plans.loading import open_store
from churnkit.plans.matrix import (
    all_window_names,
    build_matrix,
    feature_array,
    feature_map,
    matrix_feature_names,
    window_map,
)
from churnkit.sources.delimited import read_delimited, write_delimited
from churnkit.sources.warehouse import Warehouse

CLAMP_FILL_FEATURES = (
    "days_between_reg_fl", "days_between_fl_df", "level", "donate_total", "has_return_date", "has_phone_number",
)


def matrix_file_schema(label: bool = True, windows=WINDOWS) -> str:
    head = "user_id string, " + ("is_churned int, " if label else "") + "level int, donate_total double, "
    means = ", ".join(f"{n} double" for n in all_window_names(windows))
    return (head + means + ", age int, gender string, days_between_reg_fl int, days_between_fl_df int, "
            "has_return_date int, has_phone_number int")


def _written(spark: SparkSession, folder: str, rows: DataFrame, schema: str) -> DataFrame:
    """Write the rows as delimited text in a new folder under ``folder`` and read them back."""
    path = f"{folder}/attempt={uuid.uuid4().hex}"
    write_delimited(rows, path, null_value="")
    return read_delimited(spark, path, schema, null_tokens=(), multi_line=True)


def materialized_matrix(spark: SparkSession, tables_dir: str, period: Period = TRAIN_PERIOD, label: bool = True,
                        store_root: str | None = None, windows=WINDOWS) -> DataFrame:
    """The wide raw matrix of ``period``, written under the store and read back from the file."""
    store = open_store(spark, tables_dir, store_root)
    wide = build_matrix(Warehouse(spark, tables_dir), period, windows, label=label)
    return _written(spark, f"{store.root}/features/raw_{'train' if label else 'score'}",
                    wide.withColumn("user_id", F.col("user_id").cast("string")), matrix_file_schema(label, windows))


def raw_feature_matrix(spark: SparkSession, tables_dir: str, period: Period = TRAIN_PERIOD,
                       store_root: str | None = None) -> DataFrame:
    """Training feature matrix: label, level, spend, 65 window means (a map) and the profile columns."""
    return window_map(materialized_matrix(spark, tables_dir, period, True, store_root))


def scoring_feature_matrix(spark: SparkSession, tables_dir: str, period: Period = SCORE_PERIOD,
                           store_root: str | None = None) -> DataFrame:
    """Feature matrix of the scoring month, without the label."""
    return window_map(materialized_matrix(spark, tables_dir, period, False, store_root), label=False)


def feature_csv_roundtrip(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The raw matrix after a write to delimited text and a typed read back."""
    return raw_feature_matrix(spark, tables_dir, store_root=store_root)


def _stats_and_matrix(spark, tables_dir, approximate=False, store_root=None):
    wide = materialized_matrix(spark, tables_dir, TRAIN_PERIOD, True, store_root)
    return cl.fit_cleaning(wide, approximate=approximate), wide


def cleaning_statistics(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Age median, its half-to-even rounding, gender mode and the five valid-ping medians."""
    stats, _ = _stats_and_matrix(spark, tables_dir, store_root=store_root)
    return cl.stats_frame(spark, stats)


def approx_cleaning_statistics(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Cleaning statistics with sketch-based medians (rank error at most 1/10000 of the count)."""
    stats, _ = _stats_and_matrix(spark, tables_dir, approximate=True, store_root=store_root)
    return cl.stats_frame(spark, stats)


def repair_age(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Age with nulls filled by the median and implausible values replaced by the rounded median."""
    stats, wide = _stats_and_matrix(spark, tables_dir, store_root=store_root)
    return wide.select("user_id", cl.repair_age(stats).alias("age"))


def repair_gender(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Gender filled and corrected with the mode, encoded 1.0 for M and 0.0 otherwise."""
    stats, wide = _stats_and_matrix(spark, tables_dir, store_root=store_root)
    return wide.select("user_id", cl.repair_gender(stats).alias("gender"))


def repair_ping_features(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Window ping means with negative or missing values replaced by the window's valid median."""
    stats, wide = _stats_and_matrix(spark, tables_dir, store_root=store_root)
    cols = [cl.repair_ping(stats, i).alias(n) for i, n in enumerate(cl.ping_columns(), start=1)]
    return wide.select("user_id", *cols)


def clamp_and_zero_fill(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Day gaps raised to zero and every other missing numeric feature filled with zero (71 entries)."""
    wide = materialized_matrix(spark, tables_dir, TRAIN_PERIOD, True, store_root)
    names = [*CLAMP_FILL_FEATURES, *all_window_names()]
    exprs = [(cl.clamp_gap(F.col(n)) if n in cl.GAP_COLUMNS else cl.zero_fill(F.col(n))).alias(n) for n in names]
    return feature_map(wide.select("user_id", *exprs), names, keep=("user_id",))


def clean_training_matrix(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                          write: bool = True) -> DataFrame:
    """The wide training matrix with every feature repaired (statistics over all its rows)."""
    stats, wide = _stats_and_matrix(spark, tables_dir, store_root=store_root)
    clean = cl.clean_matrix(wide, stats, matrix_feature_names())
    if not write:
        return clean
    store = open_store(spark, tables_dir, store_root)
    schema = "user_id string, is_churned int, " + ", ".join(f"{n} double" for n in matrix_feature_names())
    return _written(spark, f"{store.root}/features/clean_train", clean, schema)


def clean_feature_matrix(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The cleaned training matrix: label and 73 non-null double features in a map."""
    return feature_map(clean_training_matrix(spark, tables_dir, store_root), matrix_feature_names())


def model_input_table(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Cleaned training rows reduced to the 65 model features, in model order."""
    return feature_array(clean_training_matrix(spark, tables_dir, store_root), MODEL_FEATURES)


def clean_scoring_matrix(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                         period: Period = SCORE_PERIOD) -> DataFrame:
    """The wide scoring matrix cleaned with statistics of the scoring rows themselves."""
    wide = materialized_matrix(spark, tables_dir, period, False, store_root)
    stats = cl.fit_cleaning(wide)
    return cl.clean_matrix(wide, stats, matrix_feature_names(), keep=("user_id",))


def scoring_input_table(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Model-ready scoring rows: player id and the 65 features."""
    return feature_array(clean_scoring_matrix(spark, tables_dir, store_root), MODEL_FEATURES, keep=("user_id",))


def preview_rows(spark: SparkSession, tables_dir: str, store_root: str | None = None, n: int = 5) -> DataFrame:
    """The first ``n`` scoring input rows by player id as text, ties by features."""
    rows = scoring_input_table(spark, tables_dir, store_root)
    return rows.orderBy("user_id", "features").limit(n)


def fit_clean_apply(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Scoring rows cleaned with statistics fitted on the training split; the statistics are stored."""
    store = open_store(spark, tables_dir, store_root)
    train_wide = materialized_matrix(spark, tables_dir, TRAIN_PERIOD, True, store.root)
    train_rows = sm.holdout_split(train_wide).filter(F.col("split") == "train")
    stats = cl.fit_cleaning(train_rows)
    store.replace("cleaning_statistics", cl.stats_frame(spark, stats), cl.CleaningStats.row_schema())
    score_wide = materialized_matrix(spark, tables_dir, SCORE_PERIOD, False, store.root)
    clean = cl.clean_matrix(score_wide, stats, matrix_feature_names(), keep=("user_id",))
    return feature_map(clean, matrix_feature_names(), keep=("user_id",))


def standardize_features(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Cleaned features centred and scaled; the fitted means and deviations are stored."""
    store = open_store(spark, tables_dir, store_root)
    clean = clean_training_matrix(spark, tables_dir, store.root)
    names = matrix_feature_names()
    scaler = fit_standardizer(clean, names)
    store.replace(
        "standardizer",
        spark.createDataFrame(list(zip(scaler.names, scaler.means, scaler.deviations)),
                              "feature string, mean double, deviation double"),
    )
    return feature_map(scaler.apply(clean), names)


def split_matrix(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    return sm.holdout_split(clean_training_matrix(spark, tables_dir, store_root, write=False))


def holdout_split(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Seeded 75/25 split of the training rows by player."""
    return split_matrix(spark, tables_dir, store_root).select("user_id", "is_churned", "split")


def class_balance(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Rows per split and label, with the synthetic rows oversampling must add to the train split."""
    return sm.class_balance(split_matrix(spark, tables_dir, store_root))


def _train_rows(spark, tables_dir, store_root=None):
    return split_matrix(spark, tables_dir, store_root).filter(F.col("split") == "train").drop("split")


def _neighbours(spark, tables_dir, approximate: bool, store_root=None) -> DataFrame:
    points = sm.minority_points(_train_rows(spark, tables_dir, store_root), matrix_feature_names())
    search = sm.approx_nearest_neighbours if approximate else sm.nearest_neighbours
    found = search(points)
    return found.join(points.select("point_id", "user_id"), "point_id").select(
        "user_id", F.col("neighbour_key").alias("neighbour_id"), "rank", "distance"
    )


def smote_neighbours(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Five nearest churned training rows of every churned training row (exact)."""
    return _neighbours(spark, tables_dir, False, store_root)


def approx_smote_neighbours(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Five nearest churned training rows found by random-projection hashing."""
    return _neighbours(spark, tables_dir, True, store_root)


def smote_oversample(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Training rows plus synthetic churned rows up to 15% of the retained rows."""
    names = matrix_feature_names()
    balanced = sm.smote_oversample(_train_rows(spark, tables_dir, store_root), names)
    return feature_map(balanced, names, keep=("user_id", "is_churned", "is_synthetic")).select(
        "user_id", "is_churned", "features", "is_synthetic")


def stand_in_scores(spark: SparkSession, tables_dir: str, period: Period = TRAIN_PERIOD, seed: int = SEED) -> DataFrame:
    """A hash score per labelled player, for checking thresholds and metrics without a model."""
    wh = Warehouse(spark, tables_dir)
    sample = churn_sample_op(wh.accounts(), wh.level_snapshots(), wh.payment_txns(), period)
    return sample.select(
        F.col("user_id").cast("string").alias("user_id"),
        unit_hash(F.col("user_id"), "score", seed).alias("score"),
        F.col("is_churned").alias("label"),
    )


def threshold_predictions(spark: SparkSession, tables_dir: str, threshold: float = CHURN_THRESHOLD) -> DataFrame:
    """0/1 predictions of the stand-in scores at the churn threshold."""
    scored = ev.threshold_predictions(stand_in_scores(spark, tables_dir), threshold)
    return scored.select("user_id", "score", "prediction")


def f1_at_threshold(spark: SparkSession, tables_dir: str, threshold: float = CHURN_THRESHOLD) -> DataFrame:
    """Confusion counts, precision, recall and positive-class F1 of the stand-in scores."""
    return ev.confusion_f1(ev.threshold_predictions(stand_in_scores(spark, tables_dir), threshold))


def best_threshold_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The F1-maximising threshold of the stand-in scores."""
    return ev.best_threshold(stand_in_scores(spark, tables_dir))



# SQL statements of the matrix-level results, in DuckDB's dialect over views named as the raw tables.

def _lookback_blocks_sql(period: Period) -> str:
    from churnkit.operators.rollups import ROLLUPS
    from churnkit.plans.cohort_jobs import churn_sample_sql
    from churnkit.plans.daily_jobs import DAILY_SQL, lookback_means_sql

    return ",\n".join(
        f"lb_{r.name} AS ({lookback_means_sql(DAILY_SQL[r.name], r.metrics, churn_sample_sql(period))})"
        for r in ROLLUPS
    )


def raw_matrix_wide_sql(period: Period = TRAIN_PERIOD, label: bool = True) -> str:
    """The wide raw matrix (one column per window mean) as SQL."""
    from churnkit.operators.rollups import ROLLUPS
    from churnkit.plans.cohort_jobs import churn_sample_sql, profile_table_sql

    joins = "\n".join(f"LEFT JOIN lb_{r.name} USING (user_id)" for r in ROLLUPS)
    head = "s.user_id, " + ("s.is_churned, " if label else "") + "s.level, s.donate_total"
    means = ", ".join(all_window_names())
    return f"""
WITH s AS ({churn_sample_sql(period)}),
{_lookback_blocks_sql(period)},
prof AS ({profile_table_sql(period)})
SELECT {head}, {means}, prof.age, prof.gender, prof.days_between_reg_fl, prof.days_between_fl_df,
       prof.has_return_date, prof.has_phone_number
FROM s
{joins}
JOIN prof USING (user_id)
"""


def _map_sql(names) -> str:
    return "MAP {" + ", ".join(f"'{n}': CAST({n} AS DOUBLE)" for n in names) + "}"


def raw_feature_matrix_sql(period: Period = TRAIN_PERIOD, label: bool = True) -> str:
    head = "user_id, " + ("is_churned, " if label else "") + "level, donate_total"
    return f"""
SELECT {head}, {_map_sql(all_window_names())} AS window_means, age, gender, days_between_reg_fl,
       days_between_fl_df, has_return_date, has_phone_number
FROM ({raw_matrix_wide_sql(period, label)})
"""


def _median_sql(expr: str, source: str, where: str = "TRUE") -> str:
    values = f"(SELECT list_sort(list(CAST({expr} AS DOUBLE))) AS l FROM {source} WHERE {expr} IS NOT NULL AND {where})"
    return (f"(SELECT CASE WHEN len(l) > 0 THEN (l[(len(l) - 1) // 2 + 1] + l[len(l) // 2 + 1]) / 2.0 END "
            f"FROM {values})")


def cleaning_statistics_sql(source: str = "m") -> str:
    """One-row statistics over a wide matrix named ``source``."""
    pings = ",\n       ".join(
        f"{_median_sql(f'avg_min_ping_{i}', source, f'avg_min_ping_{i} >= 0')} AS ping_median_{i}"
        for i in range(1, len(WINDOWS) + 1))
    return f"""
SELECT {_median_sql('age', source)} AS age_median,
       round_even({_median_sql('age', source)}, 0) AS age_fill_outlier,
       (SELECT gender FROM {source} WHERE gender IS NOT NULL GROUP BY gender ORDER BY count(*) DESC, gender LIMIT 1)
         AS gender_mode,
       {pings}
"""


def _repairs_sql() -> dict:
    age = "coalesce(CAST(m.age AS DOUBLE), st.age_median)"
    gender = "coalesce(m.gender, st.gender_mode)"
    exprs = {
        "age": f"coalesce(CASE WHEN {age} < 7 OR {age} > 80 THEN st.age_fill_outlier ELSE {age} END, 0.0)",
        "gender": (f"CASE WHEN (CASE WHEN {gender} IN ('M', 'F') THEN {gender} ELSE st.gender_mode END) = 'M' "
                   "THEN 1.0 ELSE 0.0 END"),
        "days_between_reg_fl": "coalesce(greatest(CAST(m.days_between_reg_fl AS DOUBLE), 0.0), 0.0)",
        "days_between_fl_df": "coalesce(greatest(CAST(m.days_between_fl_df AS DOUBLE), 0.0), 0.0)",
    }
    for i in range(1, len(WINDOWS) + 1):
        c = f"m.avg_min_ping_{i}"
        exprs[f"avg_min_ping_{i}"] = f"coalesce(CASE WHEN {c} >= 0 THEN {c} ELSE st.ping_median_{i} END, 0.0)"
    return exprs


def _clean_expr(name: str) -> str:
    return _repairs_sql().get(name, f"coalesce(CAST(m.{name} AS DOUBLE), 0.0)")


def clean_matrix_sql(period: Period = TRAIN_PERIOD, label: bool = True) -> str:
    """The wide cleaned matrix as SQL, statistics over its own rows."""
    cols = ", ".join(f"{_clean_expr(n)} AS {n}" for n in matrix_feature_names())
    head = "m.user_id" + (", m.is_churned" if label else "")
    return f"""
WITH m AS ({raw_matrix_wide_sql(period, label)}),
st AS ({cleaning_statistics_sql('m')})
SELECT {head}, {cols} FROM m, st
"""


RAW_FEATURE_MATRIX_SQL = raw_feature_matrix_sql()
FEATURE_CSV_ROUNDTRIP_SQL = RAW_FEATURE_MATRIX_SQL
SCORING_FEATURE_MATRIX_SQL = raw_feature_matrix_sql(SCORE_PERIOD, label=False)

CLEANING_STATISTICS_SQL = f"""
WITH m AS ({raw_matrix_wide_sql()})
{cleaning_statistics_sql('m')}
"""

_WITH_STATS = f"WITH m AS ({raw_matrix_wide_sql()}),\nst AS ({cleaning_statistics_sql('m')})"

REPAIR_AGE_SQL = f"""
{_WITH_STATS}
SELECT m.user_id, CASE WHEN coalesce(CAST(m.age AS DOUBLE), st.age_median) < 7
                         OR coalesce(CAST(m.age AS DOUBLE), st.age_median) > 80
                       THEN st.age_fill_outlier ELSE coalesce(CAST(m.age AS DOUBLE), st.age_median) END AS age
FROM m, st
"""

REPAIR_GENDER_SQL = f"""
{_WITH_STATS}
SELECT m.user_id, {_repairs_sql()['gender']} AS gender FROM m, st
"""

REPAIR_PING_FEATURES_SQL = f"""
{_WITH_STATS}
SELECT m.user_id, {", ".join(f"{_repairs_sql()[f'avg_min_ping_{i}']} AS avg_min_ping_{i}" for i in range(1, 6))}
FROM m, st
"""

CLAMP_AND_ZERO_FILL_SQL = f"""
WITH m AS ({raw_matrix_wide_sql()}),
f AS (SELECT m.user_id, {", ".join(
    f"{_repairs_sql()[n] if n in cl.GAP_COLUMNS else f'coalesce(CAST(m.{n} AS DOUBLE), 0.0)'} AS {n}"
    for n in (*CLAMP_FILL_FEATURES, *all_window_names()))}
      FROM m)
SELECT user_id, {_map_sql((*CLAMP_FILL_FEATURES, *all_window_names()))} AS features FROM f
"""

CLEAN_FEATURE_MATRIX_SQL = f"""
SELECT user_id, is_churned, {_map_sql(matrix_feature_names())} AS features FROM ({clean_matrix_sql()})
"""

MODEL_INPUT_TABLE_SQL = f"""
SELECT user_id, is_churned, [{", ".join(MODEL_FEATURES)}] AS features FROM ({clean_matrix_sql()})
"""

SCORING_INPUT_TABLE_SQL = f"""
SELECT user_id, [{", ".join(MODEL_FEATURES)}] AS features FROM ({clean_matrix_sql(SCORE_PERIOD, label=False)})
"""

PREVIEW_ROWS_SQL = f"""
SELECT user_id, features FROM ({SCORING_INPUT_TABLE_SQL}) ORDER BY user_id, features LIMIT 5
"""

_SPLIT = "CASE WHEN (('0x' || substr(md5('42:split:' || user_id), 1, 8))::UBIGINT / 4294967296.0) < 0.25 " \
         "THEN 'holdout' ELSE 'train' END"

FIT_CLEAN_APPLY_SQL = f"""
WITH t AS (SELECT * FROM ({raw_matrix_wide_sql()}) WHERE {_SPLIT} = 'train'),
st AS ({cleaning_statistics_sql('t')}),
m AS ({raw_matrix_wide_sql(SCORE_PERIOD, label=False)}),
c AS (SELECT m.user_id, {", ".join(f"{_clean_expr(n)} AS {n}" for n in matrix_feature_names())} FROM m, st)
SELECT user_id, {_map_sql(matrix_feature_names())} AS features FROM c
"""

HOLDOUT_SPLIT_SQL = f"""
SELECT user_id, is_churned, {_SPLIT} AS split FROM ({raw_matrix_wide_sql()})
"""

CLASS_BALANCE_SQL = f"""
WITH c AS (SELECT split, is_churned, count(*) AS n FROM ({HOLDOUT_SPLIT_SQL}) GROUP BY split, is_churned),
t AS (SELECT coalesce(sum(n) FILTER (WHERE is_churned = 0), 0) AS maj, coalesce(sum(n) FILTER (WHERE is_churned = 1), 0)
             AS mn FROM c WHERE split = 'train')
SELECT c.split, c.is_churned, c.n AS rows,
       CASE WHEN c.split = 'train' THEN CAST(greatest(floor(0.15 * t.maj - t.mn), 0) AS BIGINT) END AS synthetic_needed
FROM c, t
"""

SMOTE_NEIGHBOURS_SQL = f"""
WITH p AS (
  SELECT user_id, [{", ".join(matrix_feature_names())}] AS vec,
         row_number() OVER (ORDER BY user_id, [{", ".join(matrix_feature_names())}]) AS pid
  FROM ({clean_matrix_sql()}) WHERE is_churned = 1 AND {_SPLIT} = 'train'
),
pairs AS (
  SELECT a.user_id, b.user_id AS neighbour_id, list_distance(a.vec, b.vec) AS distance,
         row_number() OVER (PARTITION BY a.pid ORDER BY list_distance(a.vec, b.vec), b.user_id, b.vec) AS rank
  FROM p a JOIN p b ON a.pid <> b.pid
)
SELECT user_id, neighbour_id, CAST(rank AS INTEGER) AS rank, distance FROM pairs WHERE rank <= 5
"""

_SCORES_SQL = """
SELECT user_id, (('0x' || substr(md5('42:score:' || user_id), 1, 8))::UBIGINT / 4294967296.0) AS score,
       is_churned AS label
FROM ({sample})
"""


def _scores_sql() -> str:
    from churnkit.plans.cohort_jobs import CHURN_SAMPLE_SQL

    return _SCORES_SQL.format(sample=CHURN_SAMPLE_SQL)


THRESHOLD_PREDICTIONS_SQL = f"""
SELECT user_id, score, CAST(CASE WHEN score > 0.28554 THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM ({_scores_sql()})
"""

F1_AT_THRESHOLD_SQL = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE label = 1 AND score > 0.28554) AS tp,
         count(*) FILTER (WHERE label <> 1 AND score > 0.28554) AS fp,
         count(*) FILTER (WHERE label = 1 AND score <= 0.28554) AS fn,
         count(*) FILTER (WHERE label <> 1 AND score <= 0.28554) AS tn
  FROM ({_scores_sql()})
)
SELECT tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM c
"""

BEST_THRESHOLD_F1_SQL = f"""
WITH s AS ({_scores_sql()}),
cand AS (SELECT DISTINCT score AS t FROM s UNION SELECT 0.0),
c AS (
  SELECT cand.t, count(*) FILTER (WHERE s.label = 1 AND s.score > cand.t) AS tp,
         count(*) FILTER (WHERE s.label <> 1 AND s.score > cand.t) AS fp,
         count(*) FILTER (WHERE s.label = 1 AND s.score <= cand.t) AS fn
  FROM cand, s GROUP BY cand.t
)
SELECT t AS threshold, CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1, tp, fp, fn
FROM c ORDER BY f1 DESC, threshold ASC LIMIT 1
"""
