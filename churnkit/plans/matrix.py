"""The feature matrix: cohort, look-back means of all seven daily tables, and the static profile.

Internally the matrix is wide (one double column per feature), which keeps every
repair and the model's vector assembly a plain projection.  ``window_map`` and
``feature_map`` turn it into the published layout with the window means, or the
cleaned features, gathered in one map column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.operators.cohort import churn_sample
from churnkit.operators.lookback import active_player_means, lookback_days, window_names
from churnkit.operators.profiles import PROFILE_COLUMNS, profile_table
from churnkit.operators.rollups import ROLLUPS
from churnkit.params import AS_OF, DATA_RANGE, LEVEL_BAND, SEED, TRAIN_PERIOD, WINDOWS, Period
from churnkit.session import ensure_checkpoint_dir

BASE_COLUMNS = ("level", "donate_total")
MOST_SENT_PLAYERS = 2_000_000  # up to so many are sent to every executor, so that events of others are dropped unshuffled


def all_window_names(windows=WINDOWS) -> list[str]:
    names = []
    for rollup in ROLLUPS:
        names.extend(window_names(rollup.metrics, windows))
    return names


def matrix_feature_names(windows=WINDOWS) -> list[str]:
    """The 73 features in matrix order: level, spend, window means, profile columns."""
    return [*BASE_COLUMNS, *all_window_names(windows), *PROFILE_COLUMNS]


def build_matrix(tables, period: Period = TRAIN_PERIOD, windows=WINDOWS, data_range: Period = DATA_RANGE,
                 level_band=LEVEL_BAND, seed: int = SEED, sample: DataFrame | None = None,
                 label: bool = True, as_of: dt.date = AS_OF) -> DataFrame:
    """The wide raw matrix for ``period`` from the raw ``tables`` (a ``Warehouse``).

    Daily rollups are restricted to the days the windows can reach, so the raw scans
    read only those days.  Each source contributes one join to the cohort and one
    aggregate keyed by player; the per-source blocks and the profile then join on
    the player key.  Ages are those on ``as_of``.
    """
    if sample is None:
        sample = churn_sample(tables.accounts(), tables.level_snapshots(), tables.payment_txns(),
                              period, level_band, seed=seed)
    # The cohort is read by every per-source block and by the profile; materialising it
    # once keeps each raw table to a single scan in the matrix plan.
    ensure_checkpoint_dir(sample.sparkSession)
    sample = sample.checkpoint(eager=True)
    days = lookback_days(period, windows, data_range)
    base_cols = ["user_id", *(["is_churned"] if label else []), *BASE_COLUMNS]
    matrix = sample.select(*base_cols)
    anchors = sample.select("user_id", "login_last_dt")
    if sample.count() <= MOST_SENT_PLAYERS:
        anchors = F.broadcast(anchors)
    for rollup in ROLLUPS:
        daily = rollup.build(tables, days, players=anchors)
        means = active_player_means(anchors, daily, rollup.metrics, windows)
        matrix = matrix.join(means, "user_id", "left")
    profiles = profile_table(sample, tables.accounts(), tables.personal_records(), as_of)
    matrix = matrix.join(profiles, "user_id", "inner")
    return matrix.select(*base_cols, *all_window_names(windows), *PROFILE_COLUMNS)


def window_map(wide: DataFrame, windows=WINDOWS, label: bool = True) -> DataFrame:
    """The published raw-matrix layout: window means gathered in ``window_means``."""
    names = all_window_names(windows)
    entries = [x for n in names for x in (F.lit(n), F.col(n).cast("double"))]
    head = [F.col("user_id").cast("string").alias("user_id")]
    if label:
        head.append("is_churned")
    return wide.select(*head, "level", "donate_total", F.create_map(*entries).alias("window_means"),
                       *PROFILE_COLUMNS)


def from_window_map(table: DataFrame, windows=WINDOWS) -> DataFrame:
    """Back to the wide layout from ``window_map``'s layout."""
    names = all_window_names(windows)
    others = [c for c in table.columns if c != "window_means"]
    head = [c for c in others if c not in PROFILE_COLUMNS]
    tail = [c for c in others if c in PROFILE_COLUMNS]
    return table.select(*head, *[F.col("window_means").getItem(n).alias(n) for n in names], *tail)


def feature_map(wide: DataFrame, feature_names, keep=("user_id", "is_churned")) -> DataFrame:
    """Features gathered in a ``features`` map column, named as the wide columns."""
    entries = [x for n in feature_names for x in (F.lit(n), F.col(n).cast("double"))]
    kept = []
    for c in keep:
        if c in wide.columns:
            kept.append(F.col(c).cast("string").alias(c) if c == "user_id" else F.col(c))
    return wide.select(*kept, F.create_map(*entries).alias("features"))


def feature_array(wide: DataFrame, feature_names, keep=("user_id", "is_churned")) -> DataFrame:
    """Features as an ordered ``array<double>``; a missing feature column is an error."""
    missing = [n for n in feature_names if n not in wide.columns]
    if missing:
        raise ValueError(f"feature columns missing from the matrix: {missing}")
    kept = []
    for c in keep:
        if c in wide.columns:
            kept.append(F.col(c).cast("string").alias(c) if c == "user_id" else F.col(c))
    return wide.select(*kept, F.array(*[F.col(n).cast("double") for n in feature_names]).alias("features"))
