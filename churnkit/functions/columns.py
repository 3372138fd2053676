"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnkit.params import SEED


def midnight(day: dt.date) -> Column:
    """A ``timestamp_ntz`` literal at 00:00 of ``day``; folds to a constant the scan can push down."""
    return F.lit(day).cast("timestamp_ntz")


def unit_hash(key: Column, purpose: str, seed: int = SEED) -> Column:
    """A repeatable draw in [0, 1) for ``key``.

    The first 8 hex digits of ``md5('{seed}:{purpose}:{key}')`` read as an unsigned
    integer, divided by 2^32.  It depends only on the key, so it is the same on any
    engine, under any partitioning and on every recomputation of a plan.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:{purpose}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2 ** 32))


def text_id(col: str | Column = "user_id") -> Column:
    """A player id as decimal text."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def parse_yyyymmdd(text: Column) -> Column:
    """An 8-digit ``yyyyMMdd`` text as a date; anything else, or an impossible date, is null."""
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_timestamp(text, F.lit("yyyyMMdd"))).cast("date")


def age_in_years(birth_date: Column, as_of: dt.date) -> Column:
    """Whole 365-day years from ``birth_date`` to ``as_of``; leap days are ignored."""
    return F.floor(F.datediff(F.lit(as_of), birth_date) / F.lit(365)).cast("int")


def day_gap(later_ts: Column, earlier_ts: Column, unknown: int = -1) -> Column:
    """Calendar days between the dates of two timestamps, ``unknown`` when either is null."""
    return F.coalesce(F.datediff(F.to_date(later_ts), F.to_date(earlier_ts)), F.lit(unknown)).cast("int")


def flag(condition: Column) -> Column:
    """A 0/1 integer flag; a null condition is 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("int")


def day_offset(anchor: Column, day: Column) -> Column:
    """Day number counted back from the anchor: the anchor day is 1, the day before 2."""
    return F.datediff(anchor, day) + F.lit(1)
