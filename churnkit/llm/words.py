"""Words of a text and hashes of word windows, as arrays.

Words are runs of characters other than the six ASCII white-space characters.  They are
kept as UTF-8 bytes, whose ``split()`` cuts at exactly those characters.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd

ASCII_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())

_STIR = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xC2B2AE3D27D4EB4F)


def in_slices(texts: pd.Series, work: Callable[[pd.Series], pd.DataFrame], chars: int = 2_000_000) -> pd.DataFrame:
    """``work`` done on the texts in order, at about ``chars`` characters at a time (one text at least)."""
    if not len(texts):
        return work(texts)
    size = texts.str.len().fillna(0).astype("int64").cumsum()
    parts = [work(part) for _, part in texts.groupby((size // chars).to_numpy(), sort=False)]
    return pd.concat(parts, ignore_index=True)


def split_words(texts: Iterable[str | None], lower: bool = False) -> tuple[list[bytes], np.ndarray]:
    """All words of the texts in order, and the number of words in each text (null: none)."""
    words: list[bytes] = []
    counts = []
    for text in texts:
        raw = text.encode() if isinstance(text, str) else b""
        found = (raw.translate(ASCII_LOWER) if lower else raw).split()
        counts.append(len(found))
        words += found
    return words, np.array(counts, dtype=np.int64)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    held = np.empty(len(words), dtype=object)
    held[:] = words
    return pd.util.hash_array(held, categorize=False)


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of two windows in this order, from their hashes."""
    mixed = (left ^ (left >> np.uint64(31))) * _STIR + right
    return (mixed ^ (mixed >> np.uint64(29))) * _SPREAD


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all windows of ``length`` words, by doubling: a window is two halves, which may overlap."""
    if length > len(hashes):
        return hashes[:0]
    if length == 1:
        return hashes
    half = (length + 1) // 2
    parts = window_hashes(hashes, half)
    return join_hashes(parts[: len(hashes) - length + 1], parts[length - half :])


def window_owner(counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For windows over texts laid end to end: the starts that stay inside one text, and the text of each."""
    ends = np.cumsum(counts)
    fits = np.maximum(counts - length + 1, 0)
    owner = np.repeat(np.arange(len(counts)), fits)
    before = np.repeat(np.cumsum(fits) - fits, fits)
    return np.arange(len(owner)) - before + np.repeat(ends - counts, fits), owner
