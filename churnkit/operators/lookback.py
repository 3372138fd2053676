"""Point-in-time look-back features: means of daily metrics in day windows before each player's anchor.

For one daily table the whole feature block is a single join to the cohort, the
means of each player and window, and one row for each player of all its windows, so
13 metrics x 5 windows cost seven joins, not 65.  Days after
the anchor fall in no window, so no feature can see activity after it.  Means
do not depend on row order (see ``window_mean``), so a recomputed partition gives
the same bits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions.columns import day_offset
from churnkit.params import WINDOWS, Period


def window_names(metrics, windows=WINDOWS) -> list[str]:
    """Feature names ``{metric}_{i}``, metric-major, ``i`` from 1."""
    return [f"{m}_{i}" for m in metrics for i in range(1, len(windows) + 1)]


def lookback_days(period: Period, windows=WINDOWS, data_range: Period | None = None) -> Period:
    """Days any window of a cohort anchored in ``period`` can reach.

    Anchors lie in ``[start, end)``, so daily rows outside ``[start - (max_hi - 1), end)``
    can never count.  Restricting the rollups to these days prunes the raw scans.
    """
    reach = max(hi for _, hi in windows)
    start = period.start - dt.timedelta(days=reach - 1)
    end = period.end
    if data_range is not None:
        start = max(start, data_range.start)
        end = min(end, data_range.end)
    return Period(start, max(start, end))


def lookback_means(cohort: DataFrame, daily: DataFrame, metrics, windows=WINDOWS) -> DataFrame:
    """One row per cohort player: mean of each metric's non-null daily values in each window.

    ``cohort`` has ``user_id`` and ``login_last_dt``; ``daily`` has ``user_id``,
    ``log_dt`` and the metric columns.  Every day with a row weighs one; a window
    without values is null; players without activity keep a row of nulls.
    """
    return cohort.select("user_id").join(active_player_means(cohort, daily, metrics, windows), "user_id", "left")


def active_player_means(cohort: DataFrame, daily: DataFrame, metrics, windows=WINDOWS) -> DataFrame:
    """As ``lookback_means``, without the players that have no daily row in any window.

    Daily rows are shuffled by player once: the join, the means of each window and the row of
    all windows keep to that.  A row is only added to the windows that it lies in.
    """
    anchors = cohort.select("user_id", "login_last_dt")
    offset = day_offset(F.col("login_last_dt"), F.col("log_dt"))
    inside = F.array(*[F.when(offset.between(lo, hi), F.lit(i)) for i, (lo, hi) in enumerate(windows, start=1)])
    joined = (
        daily.select("user_id", "log_dt", *metrics)
        .repartition("user_id")
        .join(anchors, "user_id", "inner")
        .select("user_id", *metrics, F.explode(inside).alias("_window"))
        .filter(F.col("_window").isNotNull())
    )
    types = dict(daily.dtypes)
    means = joined.groupBy("user_id", "_window").agg(
        *[window_mean(F.col(m), exact_sum=types[m] in _INTEGRAL).alias(m) for m in metrics])
    return means.groupBy("user_id").agg(
        *[F.max(F.when(F.col("_window") == i, F.col(m))).alias(f"{m}_{i}") for m in metrics for i in range(1, len(windows) + 1)])


_INTEGRAL = ("tinyint", "smallint", "int", "bigint")


def window_mean(value, exact_sum: bool):
    """Mean of the non-null ``value``s of a group; null when there are none.

    Integer sums are exact in any order.  For doubles the values of the group
    (at most one per day of the window) are summed in ascending order, so the mean
    does not depend on how rows reach the aggregate and is the same on every run
    and every engine that sums in that order.
    """
    n = F.count(value)
    if exact_sum:
        return F.when(n > 0, F.sum(value).cast("double") / n)
    values = F.sort_array(F.collect_list(value.cast("double")))
    return F.when(n > 0, F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v) / n)
