"""Removal of passages that an earlier document holds too, by level-wise doubling.

A passage of ``width`` words can only repeat if every shorter window inside it does.  So the
search begins with short windows, and windows repeated at one length alone are extended to
twice that length (at most), until ``width`` is reached or no candidate survives.  Below
``width``, each passage is stood for by the least hash among its short windows: equal passages
have the same one, and neighbours mostly share it, so a twentieth of the windows is shuffled.

Documents with the same text form a class.  Only its first document (by doc_id) is searched;
all words of the others lie in passages of the first, if it has ``width`` words at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.storage import stored
from churnkit.llm.words import in_slices, split_words, window_hashes, window_owner, word_hashes

LAST_ID = 2**63 - 1


def window_lengths(width: int, shortest: int = 16) -> list[int]:
    """Lengths from the first to ``width``, each at most twice the one before."""
    lengths = [width]
    while lengths[0] > shortest:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _passages(texts: pd.Series, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all texts end to end, starts and texts of all passages, and the first word of each text."""
    words, counts = split_words(texts)
    starts, owner = window_owner(counts, width)
    return word_hashes(words), starts, owner, np.cumsum(counts) - counts


def least_inside(hashes: np.ndarray, length: int, width: int) -> np.ndarray:
    """For each window of ``width`` words: the least hash of its windows of ``length`` words."""
    short = window_hashes(hashes, length)
    return np.lib.stride_tricks.sliding_window_view(short, width - length + 1).min(axis=1)


def _candidates(frame: pd.DataFrame, hashes: np.ndarray, starts: np.ndarray, before: int, width: int) -> np.ndarray:
    """Which passages had a repeated window at length ``before`` (0: all)."""
    if not before or not len(starts):
        return np.ones(len(starts), dtype=bool)
    repeated = np.unique(np.concatenate(list(frame.repeated)))
    return np.isin(least_inside(hashes, before, width)[starts].view(np.int64), repeated)


def _parts(frames: Iterator[pd.DataFrame], chars: int = 2_000_000) -> Iterator[pd.DataFrame]:
    for frame in frames:
        size = frame.text.str.len().fillna(0).astype("int64").cumsum()
        yield from (part.reset_index(drop=True) for _, part in frame.groupby((size // chars).to_numpy(), sort=False))


def _sampled(frames: Iterator[pd.DataFrame], length: int, before: int, width: int) -> Iterator[pd.DataFrame]:
    for frame in _parts(frames):
        hashes, starts, owner, _ = _passages(frame.text, width)
        if len(starts):
            kept = _candidates(frame, hashes, starts, before, width)
            least, owner = least_inside(hashes, length, width)[starts[kept]].view(np.int64), owner[kept]
            new = np.ones(len(least), dtype=bool)
            new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
            yield pd.DataFrame({"window": least[new], "short": frame.short.to_numpy()[owner[new]]})


def _full(frames: Iterator[pd.DataFrame], before: int, width: int) -> Iterator[pd.DataFrame]:
    for frame in _parts(frames):
        hashes, starts, owner, first = _passages(frame.text, width)
        if len(starts):
            kept = _candidates(frame, hashes, starts, before, width)
            starts, owner = starts[kept], owner[kept]
            yield pd.DataFrame({"window": window_hashes(hashes, width)[starts].view(np.int64),
                                "doc_id": frame.doc_id.to_numpy()[owner], "short": frame.short.to_numpy()[owner],
                                "start": starts - first[owner]})


def _without(texts: pd.Series, starts: pd.Series, copies: pd.Series, width: int) -> pd.DataFrame:
    rows = []
    for text, own, copy in zip(texts, starts, copies, strict=True):
        words = text.encode().split() if isinstance(text, str) else []
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        if copy and len(words) >= width:
            edges[0] = 1
        elif not copy and own is not None:
            np.add.at(edges, np.asarray(own, dtype=np.int64), 1)
            np.add.at(edges, np.asarray(own, dtype=np.int64) + width, -1)
        removed = np.cumsum(edges)[:-1] > 0
        kept = [w for w, gone in zip(words, removed.tolist(), strict=True) if not gone] if removed.any() else words
        rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])


def _of_windows(rows: DataFrame, found: DataFrame, n_rows: int) -> DataFrame:
    """Rows whose window is in ``found`` (window, n: its number of rows), with found's other columns.

    A window that holds over a thousandth of all rows would make one task long.  Under a thousand
    are so common, so these are broadcast and their rows stay where they are.
    """
    common = F.col("n") * 1000 > n_rows
    hot = F.broadcast(found.where(common).drop("n"))
    others = rows.join(hot.select("window"), "window", "left_anti").join(found.where(~common).drop("n"), "window")
    return rows.join(hot, "window").unionByName(others)


def remove_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove each word inside a passage of ``width`` words that also starts in a document with a smaller doc_id.

    Returns one row per document row: doc_id, n_words, n_removed, kept_text (kept words joined
    by one space).  Passages are judged on the input, not on what is left.  A null text has no
    words; a null doc_id counts as larger than any other.
    """
    docs = docs.select(docs.doc_id.cast("long").alias("doc_id"), docs.text)
    keyed = docs.select("doc_id", F.coalesce("doc_id", F.lit(LAST_ID)).alias("place"), "text",
                        F.md5(F.coalesce("text", F.lit(""))).alias("class"), F.xxhash64("text").alias("short"))
    firsts = stored(keyed.groupBy("class", "short").agg(F.min("place").alias("first")), "text-classes")
    *lengths, _ = window_lengths(width)
    searched = keyed.select(F.col("place").alias("doc_id"), "class", "short", "text")
    before = 0
    for length in lengths:
        columns = ["short", "text", *(["repeated"] if before else [])]
        windows = searched.select(columns).mapInPandas(
            lambda frames, length=length, before=before: _sampled(frames, length, before, width), "window long, short long")
        windows = stored(windows.distinct(), "short-windows")
        repeated = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1")
        repeated = (_of_windows(windows, stored(repeated, "repeated-windows"), windows.count()).groupBy("short")
                    .agg(F.collect_list("window").alias("repeated")))
        if not before:
            repeated = repeated.join(firsts, "short").select("class", F.col("first").alias("doc_id"), "repeated")
            searched = searched.join(repeated, ["class", "doc_id"]).dropDuplicates(["class"])
        else:
            searched = searched.drop("repeated").join(repeated, "short")
        searched, before = stored(searched, "candidate-texts"), length
    windows = stored(searched.select("doc_id", "short", "text", *(["repeated"] if before else [])).mapInPandas(
        lambda frames: _full(frames, before, width), "window long, doc_id long, short long, start int"), "full-windows")
    earliest = (windows.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n"))
                .where("low < high").select("window", "low", "n"))
    repeats = (_of_windows(windows, stored(earliest, "earliest-windows"), windows.count()).where("doc_id > low")
               .groupBy(F.col("doc_id").alias("first"), "short").agg(F.collect_list("start").alias("starts")))
    info = stored(firsts.join(repeats, ["first", "short"], "left").select("class", "first", "starts"), "repeated-passages")

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def without(texts: pd.Series, starts: pd.Series, copies: pd.Series) -> pd.DataFrame:
        return in_slices(texts, lambda part: _without(part, starts[part.index], copies[part.index], width))

    return (keyed.join(info, "class", "left")
            .select("doc_id", without.asNondeterministic()("text", "starts", F.col("place") > F.col("first")).alias("result"))
            .select("doc_id", "result.*"))
