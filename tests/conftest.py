import math
import os
import tempfile
from collections import Counter

import pytest

from churnkit.session import build_session

RAW_TABLES = (
    "accounts", "level_snapshots", "payment_txns", "client_sessions", "match_players",
    "complaints", "ping_samples", "shop_purchases", "personal_records",
    *(f"export_{name}" for name in ("sample", "profiles", "payments", "reports", "logins", "sessions", "shop")),
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "churnkit-tests", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="churnkit-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    path = scale_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="churnkit-test-")


def duck_rows(sql: str, tables_dir: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value):
    import datetime as dt
    import decimal

    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df, sql: str, tables_dir: str):
    got = as_multiset(tuple(r) for r in df.collect())
    want = as_multiset(duck_rows(sql, tables_dir))
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
