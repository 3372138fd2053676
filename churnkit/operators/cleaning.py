"""Repair missing and invalid values of a feature matrix.

Fitting takes one pass of statistics over the matrix (age median, gender mode,
per-window median of valid pings); filling with a median leaves the median
unchanged, so no statistic needs recomputing after a repair.  Applying them is a
single projection of literal-valued expressions, so it runs inside whole-stage
codegen and needs no join.  The fitted statistics are a small value object that
can be saved and reused, for example to clean scoring rows with training
statistics.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.functions.quantiles import approx_medians, exact_medians
from churnkit.params import AGE_BAND, WINDOWS

GAP_COLUMNS = ("days_between_reg_fl", "days_between_fl_df")
VALID_GENDERS = ("M", "F")


def ping_columns(windows=WINDOWS) -> list[str]:
    return [f"avg_min_ping_{i}" for i in range(1, len(windows) + 1)]


def bround_half_even(value: float | None) -> float | None:
    """Round to the nearest integer, ties to even (22.5 gives 22)."""
    if value is None:
        return None
    return float(round(value))


@dataclass
class CleaningStats:
    age_median: float | None
    age_fill_outlier: float | None
    gender_mode: str | None
    ping_medians: list

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "CleaningStats":
        return cls(**json.loads(text))

    def as_row(self) -> tuple:
        return (self.age_median, self.age_fill_outlier, self.gender_mode, *self.ping_medians)

    @staticmethod
    def row_schema(windows=WINDOWS) -> str:
        pings = ", ".join(f"ping_median_{i} double" for i in range(1, len(windows) + 1))
        return f"age_median double, age_fill_outlier double, gender_mode string, {pings}"


def fit_cleaning(matrix: DataFrame, windows=WINDOWS, approximate: bool = False,
                 accuracy: int = 10000) -> CleaningStats:
    """Statistics over all rows of ``matrix`` (wide, with ``age``, ``gender`` and ping columns)."""
    columns = {"age": F.col("age")}
    for name in ping_columns(windows):
        columns[name] = F.when(F.col(name) >= 0, F.col(name))
    medians = (approx_medians if approximate else exact_medians)(matrix, columns, accuracy)
    mode_row = matrix.agg(F.mode("gender", True).alias("m")).collect()[0]
    age_median = medians["age"]
    return CleaningStats(
        age_median=age_median,
        age_fill_outlier=bround_half_even(age_median),
        gender_mode=mode_row["m"],
        ping_medians=[medians[name] for name in ping_columns(windows)],
    )


def _lit(value, type_name: str) -> Column:
    return F.lit(value).cast(type_name)


def repair_age(stats: CleaningStats, age: Column | None = None, band=AGE_BAND) -> Column:
    """Null age becomes the median; then ages outside ``band`` become the median rounded half to even."""
    age = F.col("age") if age is None else age
    filled = F.coalesce(age.cast("double"), _lit(stats.age_median, "double"))
    lo, hi = band
    return F.when((filled < lo) | (filled > hi), _lit(stats.age_fill_outlier, "double")).otherwise(filled)


def repair_gender(stats: CleaningStats, gender: Column | None = None) -> Column:
    """Null or invalid gender becomes the mode; then M is 1.0, F 0.0 and anything left 0.0."""
    gender = F.col("gender") if gender is None else gender
    filled = F.coalesce(gender, _lit(stats.gender_mode, "string"))
    fixed = F.when(filled.isin(*VALID_GENDERS), filled).otherwise(_lit(stats.gender_mode, "string"))
    return F.when(fixed == F.lit("M"), F.lit(1.0)).otherwise(F.lit(0.0))


def repair_ping(stats: CleaningStats, index: int, column: Column | None = None) -> Column:
    """A negative or null window ping becomes that window's median of valid values (0 if none)."""
    name = f"avg_min_ping_{index}"
    column = F.col(name) if column is None else column
    median = _lit(stats.ping_medians[index - 1], "double")
    return F.coalesce(F.when(column >= 0, column.cast("double")).otherwise(median), F.lit(0.0))


def clamp_gap(column: Column) -> Column:
    """Negative day gaps (including -1 for unknown) and nulls become 0."""
    return F.coalesce(F.greatest(column.cast("double"), F.lit(0.0)), F.lit(0.0))


def zero_fill(column: Column) -> Column:
    return F.coalesce(column.cast("double"), F.lit(0.0))


def clean_matrix(matrix: DataFrame, stats: CleaningStats, feature_names, windows=WINDOWS,
                 keep=("user_id", "is_churned")) -> DataFrame:
    """Every feature repaired, as a non-null double, in ``feature_names`` order."""
    pings = {name: i for i, name in enumerate(ping_columns(windows), start=1)}
    exprs = []
    for name in feature_names:
        if name == "age":
            expr = F.coalesce(repair_age(stats), F.lit(0.0))
        elif name == "gender":
            expr = repair_gender(stats)
        elif name in GAP_COLUMNS:
            expr = clamp_gap(F.col(name))
        elif name in pings:
            expr = repair_ping(stats, pings[name])
        else:
            expr = zero_fill(F.col(name))
        exprs.append(expr.alias(name))
    kept = [c for c in keep if c in matrix.columns]
    return matrix.select(*kept, *exprs)


def stats_frame(spark, stats: CleaningStats, windows=WINDOWS) -> DataFrame:
    return spark.createDataFrame([stats.as_row()], CleaningStats.row_schema(windows))
