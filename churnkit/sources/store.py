"""A folder of materialised tables with atomic replace.

Each table lives under ``{root}/{name}/`` as numbered versions ``v00001``,
``v00002``, ... .  A version counts only once Spark's job commit has written its
``_SUCCESS`` marker, so a write that stops half way is never read: readers see
the previous committed version, and the next write simply takes a new number.
A version can also hold some days only, which its name tells: ``v00003_2019-12-25_2020-01-01``.
Such days take the place of those before, and the files of all other days stay as they are.
Nothing is deleted, so a replace never destroys data that a concurrent reader or
an earlier run still needs; pruning old versions is left to the owner of the folder.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v(\d{5,})(?:_([\d-]{10})_([\d-]{10}))?$")
MOST_DAY_VERSIONS = 30  # after so many, a table is written as a whole again


class FileSystemClient:
    """Hadoop FileSystem calls, so the store works on any cluster file system."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        return self._Path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return self._fs(path).exists(self._Path(path))

    def children(self, path: str) -> list[str]:
        p = self._Path(path)
        fs = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


class TableStore:
    """Typed, versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystemClient(spark)

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[tuple[int, str, str | None, str | None]]:
        """Number, folder and, for a version of some days, the first of them and the first after them."""
        found = [(_VERSION.match(child), child) for child in self.fs.children(self.table_dir(name))]
        return sorted((int(m[1]), child, m[2], m[3]) for m, child in found if m)

    def _current(self, name: str) -> list[tuple[int, str, str | None, str | None]]:
        """The last whole committed version and those of single days after it, newest first."""
        current = []
        for version in reversed(self._versions(name)):
            if self.fs.exists(f"{self.table_dir(name)}/{version[1]}/_SUCCESS"):
                current.append(version)
                if version[2] is None:
                    return current
        return []

    def exists(self, name: str) -> bool:
        return bool(self._current(name))

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        current = self._current(name)
        if not current:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        reader = self.spark.read
        if schema:
            reader = reader.schema(schema)
        parts, replaced = [], F.lit(False)
        for _, folder, start, end in current:
            rows = reader.parquet(f"{self.table_dir(name)}/{folder}")
            parts.append(rows.where(~replaced) if parts else rows)
            if start:
                replaced = replaced | (F.col("log_dt") >= F.lit(start).cast("date")) & (F.col("log_dt") < F.lit(end).cast("date"))
        return reduce(DataFrame.unionByName, parts)

    def create_if_absent(self, name: str, schema: str) -> None:
        """An empty typed table, unless a committed version already exists."""
        if not self.exists(name):
            self._write(name, self.spark.createDataFrame([], schema))

    def replace(self, name: str, df: DataFrame, schema: str | None = None,
                partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` as the table's new version (never appending) and return the stored rows."""
        if schema:
            df = conform(df, schema)
        self._write(name, df, partition_by)
        return self.read(name, schema)

    def replace_days(self, name: str, df: DataFrame, start: dt.date, end: dt.date, schema: str) -> DataFrame:
        """Make ``df`` the rows with ``log_dt`` from ``start`` to before ``end``; returns the stored table."""
        if len(self._current(name)) > MOST_DAY_VERSIONS:
            inside = (F.col("log_dt") >= F.lit(start)) & (F.col("log_dt") < F.lit(end))
            return self.replace(name, self.read(name, schema).where(~inside).unionByName(conform(df, schema)), schema)
        self._write(name, conform(df, schema), days=f"_{start}_{end}")
        return self.read(name, schema)

    def _write(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = (), days: str = "") -> None:
        existing = self._versions(name)
        version = existing[-1][0] + 1 if existing else 1
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.table_dir(name)}/v{version:05d}{days}")


def conform(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast ``df``'s columns to a DDL schema, in its order."""
    struct = df.sparkSession.createDataFrame([], schema).schema
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in struct.fields])
