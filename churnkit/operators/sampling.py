"""Hold-out split, class counts, nearest churned neighbours and SMOTE oversampling.

Nothing here gathers the minority class in one place.  Neighbour search is exact and
distributed: identical vectors are collapsed into one representative, and these are searched
with a metric index (``neighbours``).  SMOTE then draws parents, neighbours and gaps from key
hashes and builds the synthetic rows with equi-joins.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.columns import unit_hash
from churnkit.operators.neighbours import hashed_vectors, nearest_vectors
from churnkit.params import HOLDOUT_SHARE, SEED, SMOTE_NEIGHBOURS, SMOTE_RATIO
from churnkit.session import ensure_checkpoint_dir


def holdout_split(df: DataFrame, share: float = HOLDOUT_SHARE, seed: int = SEED) -> DataFrame:
    """Adds ``split``: 'holdout' when the player's ``split`` hash is below ``share``, else 'train'.

    It depends only on the player id, so all rows of a player share a split and
    the result does not depend on row order or partitioning.
    """
    u = unit_hash(F.col("user_id").cast("string"), "split", seed)
    return df.withColumn("split", F.when(u < F.lit(share), F.lit("holdout")).otherwise(F.lit("train")))


def synthetic_needed(n_majority: int, n_minority: int, ratio: float = SMOTE_RATIO) -> int:
    """Rows oversampling must add so that minority / majority reaches ``ratio``."""
    return max(0, math.floor(ratio * n_majority - n_minority))


def class_balance(split_df: DataFrame, ratio: float = SMOTE_RATIO) -> DataFrame:
    """Rows per split and label; the train rows also carry the number of synthetic rows needed."""
    counts = split_df.groupBy("split", "is_churned").agg(F.count(F.lit(1)).alias("rows"))
    in_split = Window.partitionBy("split")
    n_maj = F.sum(F.when(F.col("is_churned") == 0, F.col("rows"))).over(in_split)
    n_min = F.sum(F.when(F.col("is_churned") == 1, F.col("rows"))).over(in_split)
    needed = F.greatest(
        F.floor(F.lit(ratio) * F.coalesce(n_maj, F.lit(0)).cast("double") - F.coalesce(n_min, F.lit(0))),
        F.lit(0),
    ).cast("bigint")
    return counts.select(
        "split", "is_churned", "rows",
        F.when(F.col("split") == "train", needed).alias("synthetic_needed"),
    )


def index_rows(df: DataFrame, order_by, id_col: str = "point_id") -> DataFrame:
    """Consecutive ids 0..n-1 in ``order_by`` order, assigned without a single-partition step.

    A distributed sort, then per-partition counts (one small row per partition)
    turned into offsets.  The sorted rows are checkpointed so the ids stay fixed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = (
        df.orderBy(*order_by)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    parts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")).collect()
    offsets, running = [], 0
    for r in sorted(parts, key=lambda r: r["_pid"]):
        offsets.append((r["_pid"], running, r["_first"]))
        running += r["_n"]
    offset_df = df.sparkSession.createDataFrame(offsets, "_pid int, _offset bigint, _first bigint")
    return (
        ordered.join(F.broadcast(offset_df), "_pid")
        .withColumn(id_col, F.col("_offset") + F.col("_mid") - F.col("_first"))
        .drop("_mid", "_pid", "_offset", "_first")
    )


def nearest_neighbours(points: DataFrame, k: int = SMOTE_NEIGHBOURS, id_col: str = "point_id",
                       key_col: str = "user_id", vec_col: str = "vec", search=nearest_vectors) -> DataFrame:
    """Exact ``k`` nearest other points of every point by Euclidean distance.

    ``points`` has a unique ``id_col``, a ``key_col`` and ``vec_col`` (array<double>).
    Equal distances are ordered by the neighbour's key as text, then its vector.
    Returns ``id_col``, ``neighbour_point``, ``neighbour_key``, ``rank`` (1 nearest)
    and ``distance``; fewer than ``k`` rows when fewer other points exist.

    Identical vectors are collapsed first into one representative, so a
    large group of equal points (say, idle players whose features are all zero)
    costs one search and a top-``k`` of its members instead of comparisons among
    all of them.  Representatives are searched with a metric index; each point then
    picks its ``k`` nearest among the ``k + 1`` smallest-key members of its own
    representative and of the nearest other representatives.
    """
    spark = points.sparkSession
    ensure_checkpoint_dir(spark)
    pts = points.select(
        F.col(id_col).alias("_pid"), F.col(key_col).cast("string").alias("_key"), F.col(vec_col).alias("_vec")
    ).checkpoint(eager=True)
    empty = spark.createDataFrame([], f"{id_col} bigint, neighbour_point bigint, neighbour_key string, "
                                     "rank int, distance double")
    if pts.count() <= 1:
        return empty
    reps = (
        pts.groupBy("_vec").agg(F.min("_pid").alias("_rep"), F.min("_key").alias("_key"))
        .checkpoint(eager=True)
    )
    members = pts.join(reps.select("_vec", "_rep"), "_vec")
    in_rep = Window.partitionBy("_rep").orderBy("_key", "_pid")
    top_members = (
        members.withColumn("_m", F.row_number().over(in_rep)).filter(F.col("_m") <= k + 1)
        .select("_rep", "_pid", "_key", "_vec").checkpoint(eager=True)
    )
    near_reps = search(reps, k)
    own = top_members.select("_rep", F.col("_pid").alias("_y"), F.col("_key").alias("neighbour_key"),
                             F.col("_vec").alias("_yv"), F.lit(0.0).alias("distance"))
    others = near_reps.join(
        top_members.select(F.col("_rep").alias("_yrep"), F.col("_pid").alias("_y"),
                           F.col("_key").alias("neighbour_key"), F.col("_vec").alias("_yv")), "_yrep"
    ).select("_rep", "_y", "neighbour_key", "_yv", "distance")
    candidates = own.unionByName(others)
    rank = F.row_number().over(Window.partitionBy("_pid").orderBy("distance", "neighbour_key", "_yv"))
    return (
        members.select("_pid", "_rep").join(candidates, "_rep")
        .filter(F.col("_pid") != F.col("_y"))
        .withColumn("rank", rank.cast("int"))
        .filter(F.col("rank") <= k)
        .select(F.col("_pid").alias(id_col), F.col("_y").alias("neighbour_point"), "neighbour_key", "rank",
                "distance")
    )


def approx_nearest_neighbours(points: DataFrame, k: int = SMOTE_NEIGHBOURS, id_col: str = "point_id",
                              key_col: str = "user_id", vec_col: str = "vec") -> DataFrame:
    """Approximate ``k`` nearest neighbours by random-projection hashing, as ``nearest_neighbours`` returns them.

    Only vectors that share a hash bucket are compared, so some neighbours can be farther ones.
    """
    return nearest_neighbours(points, k, id_col, key_col, vec_col, search=hashed_vectors)


def minority_points(train: DataFrame, feature_names, label_col: str = "is_churned") -> DataFrame:
    """Churned rows as indexed points (``point_id``, ``user_id``, ``vec``), in a fixed order."""
    rows = train.filter(F.col(label_col) == 1).select(
        F.col("user_id").cast("string").alias("user_id"),
        F.array(*[F.col(c).cast("double") for c in feature_names]).alias("vec"),
    )
    return index_rows(rows, [F.col("user_id"), F.col("vec")])


def smote_oversample(train: DataFrame, feature_names, ratio: float = SMOTE_RATIO, k: int = SMOTE_NEIGHBOURS,
                     seed: int = SEED, label_col: str = "is_churned", approximate: bool = False) -> DataFrame:
    """Train rows plus synthetic churned rows until churned / retained reaches ``ratio``.

    New row ``j`` takes parent ``floor(u_parent(j) * n_min)``, one of the parent's
    neighbours chosen by ``u_neighbour(j)``, and a gap ``u_gap(j)`` in [0, 1), all key
    hashes of ``j``, so reruns agree.  Input rows come back unchanged with
    ``is_synthetic`` false; synthetic rows have a null ``user_id``.
    """
    counts = {r[label_col]: r["n"] for r in train.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).collect()}
    n_maj, n_min = counts.get(0, 0), counts.get(1, 0)
    if n_min < k + 1:
        raise ValueError(f"oversampling needs at least {k + 1} churned rows, got {n_min}")
    kept = train.withColumn("is_synthetic", F.lit(False))
    n_new = synthetic_needed(n_maj, n_min, ratio)
    if n_new <= 0:
        return kept
    spark = train.sparkSession
    points = minority_points(train, feature_names, label_col)
    search = approx_nearest_neighbours if approximate else nearest_neighbours
    neighbours = search(points, k)
    fan = neighbours.groupBy("point_id").agg(F.count(F.lit(1)).alias("_fan"))
    draws = spark.range(n_new).select(
        F.col("id").alias("_j"),
        F.floor(unit_hash(F.col("id"), "smote-parent", seed) * F.lit(n_min)).cast("bigint").alias("point_id"),
        unit_hash(F.col("id"), "smote-neighbour", seed).alias("_un"),
        unit_hash(F.col("id"), "smote-gap", seed).alias("_gap"),
    )
    parents = points.select("point_id", F.col("vec").alias("_xv"))
    chosen = (
        draws.join(fan, "point_id")
        .withColumn("rank", (F.floor(F.col("_un") * F.col("_fan")) + 1).cast("int"))
        .join(neighbours.select("point_id", "rank", "neighbour_point"), ["point_id", "rank"])
        .join(parents, "point_id")
        .join(points.select(F.col("point_id").alias("neighbour_point"), F.col("vec").alias("_yv")),
              "neighbour_point")
    )
    mixed = F.zip_with(F.col("_xv"), F.col("_yv"), lambda x, y: x + F.col("_gap") * (y - x)).alias("_new")
    synthetic = chosen.select(mixed).select(
        F.lit(None).cast(train.schema["user_id"].dataType).alias("user_id"),
        F.lit(1).cast(train.schema[label_col].dataType).alias(label_col),
        *[F.col("_new")[i].alias(name) for i, name in enumerate(feature_names)],
        F.lit(True).alias("is_synthetic"),
    )
    other = [c for c in train.columns if c not in ("user_id", label_col, *feature_names)]
    for c in other:
        synthetic = synthetic.withColumn(c, F.lit(None).cast(train.schema[c].dataType))
    return kept.unionByName(synthetic.select(*kept.columns))
