"""Exact and approximate medians that never gather a whole column in one task.

``exact_medians`` encloses each middle rank between values that an approximate-percentile
sketch names, and counts the rows below them in a distributed pass.  Each pass keeps a small
share of the rows before it (four times the sketch's error), until a named value has the very
rank.  Only these values and their counts reach the driver, however many rows there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _long(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    entries = [F.struct(F.lit(name).alias("name"), col.cast("double").alias("value")) for name, col in columns.items()]
    return (
        df.select(F.explode(F.array(*entries)).alias("_e"))
        .select("_e.name", "_e.value")
        .filter(F.col("value").isNotNull() & ~F.isnan("value"))
    )


def approx_medians(df: DataFrame, columns: dict[str, Column], accuracy: int = 10000) -> dict[str, float | None]:
    """Medians from the percentile sketch: a value of the column within ``1/accuracy`` of the middle rank."""
    if not columns:
        return {}
    long = _long(df, columns)
    rows = long.groupBy("name").agg(F.percentile_approx("value", 0.5, accuracy).alias("m")).collect()
    found = {r["name"]: r["m"] for r in rows}
    return {name: found.get(name) for name in columns}


def exact_medians(df: DataFrame, columns: dict[str, Column], accuracy: int = 10000) -> dict[str, float | None]:
    """Exact medians (mean of the two middle values for an even count) of each named column.

    Nulls and NaN are ignored; a column without values has median None.
    """
    if not columns:
        return {}
    as_double = {name: col.cast("double") for name, col in columns.items()}
    rows = df.select(*[F.when(~F.isnan(v), v).alias(f"c{k}") for k, v in enumerate(as_double.values())]).cache()
    try:
        sizes = rows.agg(*[F.count(c).alias(c) for c in rows.columns]).first()
        middle = {c: ((sizes[c] - 1) // 2, sizes[c] // 2) for c in rows.columns if sizes[c]}
        found = _values_at_ranks(rows, {(c, rank): sizes[c] for c, ranks in middle.items() for rank in ranks}, accuracy)
    finally:
        rows.unpersist()
    return {name: sum(found[c, rank] for rank in middle[c]) / 2 if c in middle else None
            for name, c in zip(columns, rows.columns, strict=True)}


def _values_at_ranks(rows: DataFrame, sizes: dict[tuple[str, int], int], accuracy: int) -> dict[tuple[str, int], float]:
    """The value of each (column, 0-based rank), given the number of values in the column."""
    found = {}
    # Each rank's value lies strictly between two bounds: the lower one, the upper one, rows up to the lower, rows between.
    ranges = {target: (None, None, 0, n) for target, n in sizes.items()}
    while ranges:
        shares: dict[tuple, list[float]] = {}  # both middle ranks of a column mostly lie in one range, and share its sketch
        for (c, rank), (low, high, before, inside) in ranges.items():
            share = (rank - before + 0.5) / inside
            shares.setdefault((c, low, high), []).extend(min(max(share + step / accuracy, 0.0), 1.0) for step in (-2, 0, 2))
        sketches = []
        for (c, low, high), some in shares.items():
            within = F.lit(True) if low is None else F.col(c) > low
            within = within if high is None else within & (F.col(c) < high)
            sketches.append(F.percentile_approx(F.when(within, F.col(c)), some, accuracy))
        cuts = {at: sorted(set(found_cuts)) for at, found_cuts in zip(shares, rows.agg(*sketches).first(), strict=True)}
        counts = dict(zip(cuts, rows.agg(*[
            F.array(*[n for cut in some for n in (F.count_if(F.col(at[0]) < cut), F.count_if(F.col(at[0]) <= cut))])
            for at, some in cuts.items()]).first(), strict=True))
        narrower = {}
        for target, (low, high, before, inside) in ranges.items():
            at, after = (target[0], low, high), before + inside
            for cut, less, up_to in zip(cuts[at], counts[at][::2], counts[at][1::2], strict=True):
                if less <= target[1] < up_to:
                    found[target] = cut
                elif up_to <= target[1] and up_to > before:
                    low, before = cut, up_to
                elif less > target[1] and less < after:
                    high, after = cut, less
            if target not in found:
                narrower[target] = (low, high, before, after - before)
        ranges = narrower
    return found
