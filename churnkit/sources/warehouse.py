"""Typed scans of the raw warehouse tables.

Each table is one Parquet dataset under a root folder, read with its declared
schema so that a drifting file cannot change a column type silently.  Filters
and projections applied later are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMAS = {
    "accounts": (
        "user_id bigint, project_id int, register_ts timestamp_ntz, login_first_ts timestamp_ntz, "
        "login_last_ts timestamp_ntz, return_ts timestamp_ntz, donate_first_ts timestamp_ntz, "
        "reg_country_name string"
    ),
    "level_snapshots": "snap_dt date, user_id bigint, level int",
    "payment_txns": (
        "txn_id bigint, global_user_id bigint, project_id int, pay_ts timestamp_ntz, log_dt date, "
        "pay_amt double"
    ),
    "client_sessions": (
        "session_id bigint, user_id bigint, login_ts timestamp_ntz, logout_ts timestamp_ntz, "
        "end_reason string, device struct<platform:string,client_version:string>, ingest_ts timestamp_ntz"
    ),
    "match_players": (
        "match_id bigint, user_id bigint, team smallint, start_ts timestamp_ntz, seconds int, kills int, "
        "deaths int, won boolean, left_early boolean, map_name string, game_mode string, "
        "ingest_ts timestamp_ntz"
    ),
    "complaints": (
        "complaint_id bigint, reporter_id bigint, reported_id bigint, match_id bigint, reason string, "
        "created_ts timestamp_ntz, comment string"
    ),
    "ping_samples": (
        "sample_id bigint, user_id bigint, measured_ts timestamp_ntz, server_codes array<string>, "
        "pings_ms array<int>, ingest_ts timestamp_ntz"
    ),
    "shop_purchases": (
        "purchase_id bigint, user_id bigint, purchase_ts timestamp_ntz, item_sku string, "
        "quantity smallint, currency string, amount int"
    ),
    "personal_records": (
        "record_id bigint, user_id bigint, dob string, gender string, phone string, created timestamp_ntz"
    ),
}


class Warehouse:
    """The raw tables of one game, stored as ``{root}/{name}.parquet``."""

    def __init__(self, spark: SparkSession, root: str, paths: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.paths = dict(paths or {})

    def path(self, name: str) -> str:
        return self.paths.get(name, f"{self.root}/{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(RAW_SCHEMAS[name]).parquet(self.path(name))

    def accounts(self) -> DataFrame:
        return self.table("accounts")

    def level_snapshots(self) -> DataFrame:
        return self.table("level_snapshots")

    def payment_txns(self) -> DataFrame:
        return self.table("payment_txns")

    def client_sessions(self) -> DataFrame:
        return self.table("client_sessions")

    def match_players(self) -> DataFrame:
        return self.table("match_players")

    def complaints(self) -> DataFrame:
        return self.table("complaints")

    def ping_samples(self) -> DataFrame:
        return self.table("ping_samples")

    def shop_purchases(self) -> DataFrame:
        return self.table("shop_purchases")

    def personal_records(self) -> DataFrame:
        return self.table("personal_records")
