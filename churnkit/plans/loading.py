"""Materialise the nine churn tables, audit them, export them and refresh day ranges.

Tables are written in a fixed order into a ``TableStore`` (atomic, versioned
replace), so a rerun or a retry never appends a second copy and a stop half way
through a table leaves the previous version readable.  A load can resume from
any table; each table is computed from the raw tables alone, so resuming never
reads the tables before it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import cohort as co
from churnkit.operators.profiles import profile_table
from churnkit.operators.rollups import ROLLUP_BY_NAME, ROLLUPS, as_daily_table
from churnkit.params import AS_OF, DATA_RANGE, LEVEL_BAND, TRAIN_PERIOD, Period, period_until
from churnkit.session import ensure_checkpoint_dir, shared_dir
from churnkit.sources.delimited import read_delimited, write_delimited
from churnkit.sources.store import TableStore
from churnkit.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TABLE_ORDER = ("sample", "profiles", "payments", "reports", "abusers", "logins", "pings", "sessions", "shop")

TABLE_SCHEMAS = {
    "sample": "user_id string, is_churned int, login_last_dt date, level int, donate_total double",
    "profiles": (
        "user_id string, age int, gender string, days_between_reg_fl int, days_between_fl_df int, "
        "has_return_date int, has_phone_number int"
    ),
    **{r.name: r.schema for r in ROLLUPS},
}

AUDIT_SCHEMA = "table_name string, position int, rows bigint, users bigint"


def default_store_root(spark: SparkSession, tables_dir: str) -> str:
    """A store folder under the shared checkpoint folder, one per raw-table folder."""
    location = tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)
    tag = hashlib.md5(location.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/churnkit/{tag}"


def open_store(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> TableStore:
    return TableStore(spark, store_root or default_store_root(spark, tables_dir))


def build_table(name: str, tables: Warehouse, period: Period = TRAIN_PERIOD, level_band=LEVEL_BAND,
                data_range: Period = DATA_RANGE, as_of: dt.date = AS_OF, players: DataFrame | None = None) -> DataFrame:
    """The published rows of one churn table, computed from the raw tables.

    ``players`` are those to profile; by default, the players of the period's sample.
    """
    if name == "profiles" and players is not None:
        players = players.withColumn("user_id", F.col("user_id").cast("bigint"))
        profiles = profile_table(players, tables.accounts(), tables.personal_records(), as_of)
        return profiles.withColumn("user_id", F.col("user_id").cast("string"))
    if name in ("sample", "profiles"):
        sample = co.churn_sample(tables.accounts(), tables.level_snapshots(), tables.payment_txns(),
                                 period, level_band)
        if name == "sample":
            return sample.withColumn("user_id", F.col("user_id").cast("string"))
        ensure_checkpoint_dir(sample.sparkSession)
        profiles = profile_table(sample.checkpoint(eager=True), tables.accounts(), tables.personal_records(), as_of)
        return profiles.withColumn("user_id", F.col("user_id").cast("string"))
    rollup = ROLLUP_BY_NAME[name]
    return as_daily_table(rollup.build(tables, data_range), rollup)


def audit_row(store: TableStore, name: str, approximate: bool = False) -> tuple:
    """(table_name, position, rows, distinct users) of a stored table."""
    df = store.read(name, TABLE_SCHEMAS[name])
    if approximate:
        users = F.approx_count_distinct("user_id", 0.02)
    else:
        users = F.countDistinct("user_id")
    row = df.agg(F.count(F.lit(1)).alias("rows"), users.alias("users")).collect()[0]
    rows, n_users = row["rows"], row["users"]
    if approximate:
        n_users = min(rows, max(1, n_users)) if rows > 0 else 0
    return name, TABLE_ORDER.index(name) + 1, rows, n_users


def load_table(store: TableStore, name: str, rows: DataFrame) -> tuple[DataFrame, tuple]:
    """Create the typed table if absent, replace its rows and audit them: the stored rows and their ``audit_row``."""
    store.create_if_absent(name, TABLE_SCHEMAS[name])
    stored = store.replace(name, rows, TABLE_SCHEMAS[name])
    audit = audit_row(store, name)
    log.info("loaded table %s (%d): %d rows, %d players", *audit)
    return stored, audit


def load_churn_tables(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                      period: Period = TRAIN_PERIOD, level_band=LEVEL_BAND, data_range: Period = DATA_RANGE,
                      start_with: str = "sample", export_dir: str | None = None,
                      stop_before: str | None = None) -> DataFrame:
    """Build the nine tables in order from ``start_with`` on, replacing each, and audit each after it loads.

    ``export_dir`` also writes each table as delimited text.  ``stop_before`` ends the
    run before the named table (a controlled stop, as after a failure); a later run
    with ``start_with`` set to it completes the load.
    """
    if start_with not in TABLE_ORDER:
        raise ValueError(f"start_with must be one of {TABLE_ORDER}")
    tables = Warehouse(spark, tables_dir)
    store = open_store(spark, tables_dir, store_root)
    audits = []
    for name in TABLE_ORDER[TABLE_ORDER.index(start_with):]:
        if name == stop_before:
            break
        stored, audit = load_table(store, name, build_table(name, tables, period, level_band, data_range))
        audits.append(audit)
        if export_dir:
            write_delimited(stored, f"{export_dir}/{name}")
    return spark.createDataFrame(audits, AUDIT_SCHEMA)


def load_single_table(spark: SparkSession, tables_dir: str, name: str, store_root: str | None = None, **params) -> DataFrame:
    """Load one churn table by itself (``params`` as in ``build_table``) and return its stored rows."""
    store = open_store(spark, tables_dir, store_root)
    return load_table(store, name, build_table(name, Warehouse(spark, tables_dir), **params))[0]


def load_sample(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load the labelled churn cohort."""
    return load_single_table(spark, tables_dir, "sample", store_root)


def load_profiles(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load the static profile of every cohort player."""
    return load_single_table(spark, tables_dir, "profiles", store_root)


def load_payments(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load amount paid and transactions per player and booking day."""
    return load_single_table(spark, tables_dir, "payments", store_root)


def load_reports(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load complaints filed per player and day."""
    return load_single_table(spark, tables_dir, "reports", store_root)


def load_abusers(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load matches shared with reported players per player and day."""
    return load_single_table(spark, tables_dir, "abusers", store_root)


def load_logins(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load client sessions and technical disconnects per player and day."""
    return load_single_table(spark, tables_dir, "logins", store_root)


def load_pings(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load mean nearest-server ping per player and day."""
    return load_single_table(spark, tables_dir, "pings", store_root)


def load_sessions(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load match performance per player and day."""
    return load_single_table(spark, tables_dir, "sessions", store_root)


def load_shop(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load silver and gold spent per player and day."""
    return load_single_table(spark, tables_dir, "shop", store_root)


def load_current_period(spark: SparkSession, tables_dir: str, run_date: dt.date = dt.date(2019, 12, 31),
                        names: tuple[str, ...] = TABLE_ORDER, store_root: str | None = None) -> DataFrame:
    """Load the named tables for the period that ends 30 days before ``run_date``, as a scheduled run does.

    Other tables stay as they are.  Profiles take their players from the stored sample.
    The store is by default one of its own, apart from that of a fixed period.
    """
    if unknown := set(names) - set(TABLE_ORDER):
        raise ValueError(f"no such tables: {sorted(unknown)}")
    store = TableStore(spark, store_root or f"{default_store_root(spark, tables_dir)}/current-period")
    tables, period, audits = Warehouse(spark, tables_dir), period_until(run_date), []
    for name in (name for name in TABLE_ORDER if name in names):
        players = store.read("sample", TABLE_SCHEMAS["sample"]) if name == "profiles" else None
        audits.append(load_table(store, name, build_table(name, tables, period, data_range=period, as_of=run_date, players=players))[1])
    return spark.createDataFrame(audits, AUDIT_SCHEMA)


def resume_churn_load(spark: SparkSession, tables_dir: str, start_with: str = "sample",
                      store_root: str | None = None, **params) -> DataFrame:
    """Continue a stopped load from ``start_with``; earlier tables are neither read nor rewritten."""
    return load_churn_tables(spark, tables_dir, store_root, start_with=start_with, **params)


def reload_without_duplicates(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                              first_run_stops_before: str | None = "abusers", **params) -> DataFrame:
    """Load the same period twice, the first run stopped part way; the second run's audit is returned."""
    load_churn_tables(spark, tables_dir, store_root, stop_before=first_run_stops_before, **params)
    return load_churn_tables(spark, tables_dir, store_root, **params)


def ensure_loaded(spark: SparkSession, tables_dir: str, store_root: str | None = None, reload: bool = True,
                  **params) -> TableStore:
    """The store with all nine tables: freshly loaded, or (``reload=False``) only the missing ones loaded."""
    store = open_store(spark, tables_dir, store_root)
    missing = [n for n in TABLE_ORDER if reload or not store.exists(n)]
    if missing:
        load_churn_tables(spark, tables_dir, store.root, start_with=missing[0], **params)
    return store


def load_audit(spark: SparkSession, tables_dir: str, store_root: str | None = None,
               approximate: bool = False, reload: bool = True) -> DataFrame:
    """Row count and distinct players of each stored table (after a fresh load unless ``reload=False``)."""
    store = ensure_loaded(spark, tables_dir, store_root, reload)
    return spark.createDataFrame([audit_row(store, n, approximate) for n in TABLE_ORDER], AUDIT_SCHEMA)


def approx_load_audit(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                      reload: bool = True) -> DataFrame:
    """Load audit with a HyperLogLog estimate of distinct players (relative error about 2%)."""
    return load_audit(spark, tables_dir, store_root, approximate=True, reload=reload)


def export_churn_csv(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                     export_dir: str | None = None, reload: bool = True) -> DataFrame:
    """Write each stored table to ``;``-separated text with a header; null as ``\\N``.

    Returns the rows written per table, counted from the written files.
    """
    store = ensure_loaded(spark, tables_dir, store_root, reload)
    export_dir = export_dir or f"{store.root}/export/{uuid.uuid4().hex}"
    written = []
    for name in TABLE_ORDER:
        write_delimited(store.read(name, TABLE_SCHEMAS[name]), f"{export_dir}/{name}")
        rows = read_delimited(spark, f"{export_dir}/{name}", TABLE_SCHEMAS[name], multi_line=True).count()
        written.append((name, rows))
    return spark.createDataFrame(written, "table_name string, rows bigint")


def read_exported_csv(spark: SparkSession, tables_dir: str, path: str | None = None,
                      store_root: str | None = None) -> DataFrame:
    """Read an exported payments file back with its declared types (exporting it first if no path is given)."""
    if path is None:
        path = f"{open_store(spark, tables_dir, store_root).root}/export/{uuid.uuid4().hex}/payments"
        write_delimited(build_table("payments", Warehouse(spark, tables_dir)), path)
    return read_delimited(spark, path, TABLE_SCHEMAS["payments"])


def refresh_daily_range(spark: SparkSession, tables_dir: str, refresh: Period | None = None,
                        store_root: str | None = None, data_range: Period = DATA_RANGE) -> DataFrame:
    """Recompute the seven daily tables for ``refresh`` days and replace only those days.

    Only the days of the range are written, atomically for each table, so a rerun after a
    stop gives the same tables.  Returns the row count of each refreshed day that has rows.
    """
    if refresh is None:
        refresh = Period(data_range.end - dt.timedelta(days=7), data_range.end)
    store = ensure_loaded(spark, tables_dir, store_root, reload=False)
    tables = Warehouse(spark, tables_dir)
    in_range = (F.col("log_dt") >= F.lit(refresh.start)) & (F.col("log_dt") < F.lit(refresh.end))
    counts = []
    for rollup in ROLLUPS:
        schema = TABLE_SCHEMAS[rollup.name]
        fresh = as_daily_table(rollup.build(tables, refresh), rollup)
        stored = store.replace_days(rollup.name, fresh, refresh.start, refresh.end, schema)
        counts.append(
            stored.filter(in_range).groupBy("log_dt").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(rollup.name).alias("table_name"), "log_dt", "rows")
        )
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def _table_sql() -> dict:
    from churnkit.plans.cohort_jobs import CHURN_SAMPLE_SQL, PROFILE_TABLE_SQL
    from churnkit.plans.daily_jobs import DAILY_SQL

    return {"sample": CHURN_SAMPLE_SQL, "profiles": PROFILE_TABLE_SQL, **DAILY_SQL}


# SQL statements of the audit results, in DuckDB's dialect over views named as the raw tables.
LOAD_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST({TABLE_ORDER.index(name) + 1} AS INTEGER) AS position, "
    f"count(*) AS rows, count(DISTINCT user_id) AS users FROM ({sql})"
    for name, sql in _table_sql().items()
)
LOAD_CHURN_TABLES_SQL = LOAD_AUDIT_SQL
RESUME_CHURN_LOAD_SQL = LOAD_AUDIT_SQL
RELOAD_WITHOUT_DUPLICATES_SQL = LOAD_AUDIT_SQL

EXPORT_CHURN_CSV_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM ({sql})" for name, sql in _table_sql().items()
)

REFRESH_DAILY_RANGE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{r.name}' AS table_name, log_dt, count(*) AS rows FROM ({_table_sql()[r.name]}) "
    "WHERE log_dt >= DATE '2019-12-25' AND log_dt < DATE '2020-01-01' GROUP BY log_dt"
    for r in ROLLUPS
)
