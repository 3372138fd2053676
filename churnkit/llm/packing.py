"""Packing of tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of squared
piece lengths, which is what attention inside documents costs).  Pieces are placed in order
of falling length; among the sequences where a piece fits every capacity, a rule selects one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.storage import stored
from churnkit.llm.tokens import ID_TYPE, encoder


@dataclass(frozen=True)
class SequenceLimits:
    """Capacities of a sequence and the rule that selects one.

    ``rule`` "norm" takes the sequence with the least weighted norm of what is left after
    placing; "dot" takes the one whose room is most alike the piece, as the weighted dot
    product of both.  Room and demand count as shares of the capacities.  Attention cost
    defaults to that of one piece of full length, which no set of shorter ones exceeds.
    """

    tokens: int = 4096
    documents: int = 4096
    attention: int = 0
    rule: str = "norm"
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def capacity(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention or self.tokens**2], dtype=np.int64)


def best_fit(demands: np.ndarray, limits: SequenceLimits) -> tuple[np.ndarray, np.ndarray]:
    """For rows (tokens, documents, attention cost): the sequence of each, and its token offset there.

    A row that exceeds a capacity by itself gets a sequence of its own.
    """
    capacity, weights = limits.capacity(), np.array(limits.weights)
    order = np.lexsort((np.arange(len(demands)), -demands[:, 0]))
    least = demands.min(axis=0) if len(demands) else capacity
    room = np.zeros((max(len(demands), 1), 3), dtype=np.int64)  # of open sequences, in the first n_open rows
    names = np.zeros(len(room), dtype=np.int64)
    n_open = made = 0
    sequence, offset = np.zeros(len(demands), dtype=np.int64), np.zeros(len(demands), dtype=np.int64)
    for item in order:
        demand = demands[item]
        fits = np.flatnonzero((room[:n_open] >= demand).all(axis=1))
        if len(fits):
            share = room[fits] / capacity
            if limits.rule == "dot":
                at = fits[np.argmax((share * (demand / capacity)) @ weights)]
            else:
                at = fits[np.argmin(np.square(share - demand / capacity) @ weights)]
        else:
            at, n_open = n_open, n_open + 1
            room[at], names[at] = capacity, made
            made += 1
        sequence[item], offset[item] = names[at], capacity[0] - room[at, 0]
        room[at] -= demand
        if (room[at] < least).any():  # nothing fits any more: the last open one takes its place
            n_open -= 1
            room[at], names[at] = room[n_open], names[n_open]
    return sequence, offset


PIECES = "doc_id long, piece int, start long, length long, ids binary"


def _demands(length: pd.Series, documents: pd.Series, attention: pd.Series) -> np.ndarray:
    return np.stack([length, documents, attention], axis=1).astype(np.int64)


def _packed_pieces(frames: Iterator[pd.DataFrame], content: str, end_id: int, limits: SequenceLimits,
                   block_tokens: int) -> Iterator[pd.DataFrame]:
    bins, rows, size = TaskContext.get().partitionId() << 32, [], 0
    end, width = np.array([end_id], dtype=ID_TYPE).tobytes(), 4 * limits.tokens

    def block() -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})
        found, out["offset"] = best_fit(_demands(out.length, out.length * 0 + 1, out.length**2), limits)
        out["bin"] = found + bins
        return out

    for frame in frames:
        for key, ids in zip(frame.doc_id, encoder(content).encode_all(frame.text), strict=True):
            ids += end
            for piece, start in enumerate(range(0, len(ids), width)):
                own = ids[start : start + width]
                rows.append((key, piece, start // 4, len(own) // 4, own))
            size += len(ids) // 4
            if size >= block_tokens:
                done = block()
                yield done
                bins, rows, size = int(done.bin.max()) + 1, [], 0
    if rows:
        yield block()


def _merged_bins(frames: Iterator[pd.DataFrame], limits: SequenceLimits) -> Iterator[pd.DataFrame]:
    for frame in frames:
        if len(frame):
            found, shift = best_fit(_demands(frame.length, frame.documents, frame.attention), limits)
            first = frame.groupby(found).bin.transform("min")  # names stay apart from those of other tasks
            yield pd.DataFrame({"bin": frame.bin, "sequence_id": first, "shift": shift})


def pack_documents(docs: DataFrame, content: str, end_id: int, limits: SequenceLimits = SequenceLimits(),
                   block_tokens: int = 8_000_000) -> DataFrame:
    """Pack every document (null text: empty) into sequences; only longer ones are cut.

    Returns one row per piece: doc_id, piece, start (its document's ids before it), length,
    ids (binary, little-endian 32-bit), sequence_id and offset in the sequence.

    Each task packs its own pieces, ``block_tokens`` at a time.  Sequences that are left with
    room are then packed once more as wholes, across tasks; only their sizes are shuffled.
    """
    rows = docs.select(docs.doc_id.cast("long").alias("doc_id"), docs.text)
    packed = stored(rows.mapInPandas(
        lambda frames: _packed_pieces(frames, content, end_id, limits, block_tokens), f"{PIECES}, offset long, bin long"), "packed")
    bins = packed.groupBy("bin").agg(F.sum("length").alias("length"), F.count("*").alias("documents"),
                                     F.sum(F.col("length") * F.col("length")).alias("attention"))
    bins = stored(bins, "packed-bins")
    least = bins.agg(F.min("length")).first()[0] or 0
    roomy = bins.where(F.col("length") <= limits.tokens - least)
    tasks = 1 + roomy.count() // 10_000
    merged = roomy.repartition(tasks).mapInPandas(lambda frames: _merged_bins(frames, limits),
                                                  "bin long, sequence_id long, shift long")
    return (packed.join(stored(merged, "merged-bins"), "bin", "left")
            .select("doc_id", "piece", "start", "length", "ids", F.coalesce("sequence_id", "bin").alias("sequence_id"),
                    (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset")))
