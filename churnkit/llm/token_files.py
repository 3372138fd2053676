"""Token files with direct access: any token is read without decoding those before it.

Ids are cut into 8-bit chunks.  Level 0 holds the lowest chunk of every id; a bitmap says
which ids go on, and the next level holds the next chunk of those alone.  The place of an
id in the next level is the number of set bits before it: a directory keeps that number for
every 512th bit, and the rest is counted inside one block.

A file is a Parquet table of segments, each with whole documents of about ``SEGMENT_TOKENS``
tokens.  Segments of a table follow one another in ascending doc_id order by (part, segment).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.tokens import ID_TYPE, encoder

SEGMENT_TOKENS = 1 << 20
BLOCK_BITS = 512
LEVEL = "struct<chunks: binary, more: binary, ranks: binary>"
SEGMENT = (f"part int, segment int, first long, n_tokens long, doc_ids array<bigint>, starts array<bigint>, "
           f"levels array<{LEVEL}>")


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Chunk levels of the ids, lowest chunk first."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(more, np.arange(0, len(more), BLOCK_BITS), dtype=np.int64) if len(more) else more
        ranks = np.concatenate([[0], np.cumsum(blocks)[:-1]]) if len(more) else np.zeros(0)
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "more": bits.tobytes(), "ranks": ranks.astype(ID_TYPE).tobytes()})
        rest = rest[more] >> np.uint32(8)
    return levels


def _bits(level: dict[str, bytes], start: int, stop: int) -> np.ndarray:
    """Continuation bits from ``start``, which is a multiple of 8, to ``stop``."""
    raw = np.frombuffer(level["more"], np.uint8, (stop + 7) // 8 - start // 8, start // 8)
    return np.unpackbits(raw, count=stop - start, bitorder="little")


def _rank(level: dict[str, bytes], place: int) -> int:
    """Set continuation bits before ``place``, from the directory and one block."""
    block = place // BLOCK_BITS
    known = np.frombuffer(level["ranks"], ID_TYPE)
    if block == len(known):  # the end of a level whose last block is full
        block -= 1
    return int(known[block]) + int(_bits(level, block * BLOCK_BITS, place).sum())


def read_tokens(levels: list[dict[str, bytes]], start: int, stop: int) -> np.ndarray:
    """Ids at places ``start`` to ``stop`` (exclusive) of a segment."""
    if stop <= start:
        return np.zeros(0, dtype=np.uint32)
    level = levels[0]
    out = np.frombuffer(level["chunks"], np.uint8, stop - start, start).astype(np.uint32)
    even = start // 8 * 8
    on = np.flatnonzero(_bits(level, even, stop)[start - even :])
    if len(on):
        below = _rank(level, start)
        out[on] |= read_tokens(levels[1:], below, below + len(on)) << np.uint32(8)
    return out


def _segments(frames: Iterator[pd.DataFrame], content: str, end_id: int) -> Iterator[pd.DataFrame]:
    part, made, first = TaskContext.get().partitionId(), 0, 0
    ids: list[bytes] = []
    doc_ids: list[int | None] = []
    starts, size, end = [], 0, np.array([end_id], dtype=ID_TYPE).tobytes()

    def segment() -> pd.DataFrame:
        levels = encode_levels(np.frombuffer(b"".join(ids), ID_TYPE))
        return pd.DataFrame([{"part": part, "segment": made, "first": first, "n_tokens": size, "doc_ids": doc_ids,
                              "starts": starts, "levels": levels}])

    for frame in frames:
        keys = [None if pd.isna(k) else int(k) for k in frame.doc_id]
        for key, found in zip(keys, encoder(content).encode_all(frame.text), strict=True):
            doc_ids.append(key)
            starts.append(size)
            ids += [found, end]
            size += len(found) // 4 + 1
            if size >= SEGMENT_TOKENS:
                yield segment()
                made, first = made + 1, first + size
                ids, doc_ids, starts, size = [], [], [], 0
    if doc_ids:
        yield segment()


def write_token_files(docs: DataFrame, path: str, content: str, end_id: int) -> None:
    """Encode every text (null: empty), end it with ``end_id`` and write the ids by ascending doc_id.

    ``content`` is a vocabulary (``tokens.vocabulary``).  Documents are dealt by ranges of
    doc_id and, where ids repeat, of a hash of the text; null ids come first.
    """
    key = docs.doc_id.cast("long")
    rows = docs.select(key.alias("doc_id"), docs.text, F.xxhash64(docs.text).alias("tie"))
    rows = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    rows.mapInPandas(lambda frames: _segments(frames, content, end_id), SEGMENT).write.parquet(path)


def _documents(frames: Iterator[pd.DataFrame], before: dict[int, int]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for row in frame.itertuples(index=False):
            stops = [*row.starts[1:], row.n_tokens]
            base = before[row.part] + row.first
            for at in range(0, len(stops), 2000):
                own = slice(at, at + 2000)
                yield pd.DataFrame({
                    "doc_id": pd.array([None if pd.isna(k) else int(k) for k in row.doc_ids[own]], dtype="Int64"),
                    "start": np.array(row.starts[own], dtype=np.int64) + base,
                    "ids": [read_tokens(row.levels, int(a), int(b)).astype(ID_TYPE).tobytes()
                            for a, b in zip(row.starts[own], stops[own], strict=True)],
                })


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), ids (binary, little-endian 32-bit).

    Only one number for each part of the files goes through the driver.
    """
    files = spark.read.schema(SEGMENT).parquet(path)
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    before, total = {}, 0
    for part, n in sizes:
        before[part], total = total, total + n
    return files.mapInPandas(lambda frames: _documents(frames, before), "doc_id long, start long, ids binary")
