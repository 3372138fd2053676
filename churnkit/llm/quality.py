"""Quality rules: repetition counts, and divergence of a text from the languages of the corpus.

Every language with enough words has two reference histograms, counted over all of its
documents: character classes, and common words (with all other words in one bin).  A
document fails when even the nearest language is too far from it, as the Jensen-Shannon
distance (base 2, 0 to 1) of either histogram.  Short texts have noisy histograms, so each
distance counts only from a minimum length on.  Other languages say nothing about a document
whose own language has no reference, so its distances don't count.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.storage import stored
from churnkit.llm.words import ASCII_LOWER, in_slices

SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CLASSES = ("lower", "upper", "digit", "space", "mark", "symbol", "beyond ASCII")


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules.

    ``min_words`` and ``max_repeated_pct`` (words in five-word windows that the text holds
    twice) are hard rules.  ``max_class_distance`` and ``max_word_distance`` apply from
    ``class_min_chars`` characters and ``word_min_words`` words on.
    """

    min_words: int = 10
    max_repeated_pct: int = 20
    max_class_distance: float = 0.3
    class_min_chars: int = 200
    max_word_distance: float = 0.43
    word_min_words: int = 60


@dataclass(frozen=True)
class Languages:
    """Reference histograms by language: shares by character class, and shares by common word, last that of all others."""

    names: list[str] = field(default_factory=list)
    classes: list[np.ndarray] = field(default_factory=list)
    words: list[tuple[list[bytes], np.ndarray]] = field(default_factory=list)


def _class_table() -> np.ndarray:
    table = np.zeros((256, len(CLASSES)), dtype=np.int64)
    kinds = [string.ascii_lowercase, string.ascii_uppercase, string.digits, SPACE.decode(), ".,;:!?'\"()-"]
    for code in range(128):
        found = [k for k, chars in enumerate(kinds) if chr(code) in chars]
        table[code, found[0] if found else CLASSES.index("symbol")] = 1
    table[0xC0:, CLASSES.index("beyond ASCII")] = 1  # lead bytes: one for each such character
    return table


CLASS_OF_BYTE = _class_table()


def class_counts(raw: bytes) -> np.ndarray:
    """Characters of a UTF-8 text in each class."""
    return np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256) @ CLASS_OF_BYTE


def _reference_counts(frames: Iterator[pd.DataFrame], held: int = 200_000) -> Iterator[pd.DataFrame]:
    """Counts by language of words, characters and, under the empty key, all words; in parts of about ``held`` words."""
    def part(lang: str, words: Counter, classes: np.ndarray, n_words: int) -> pd.DataFrame:
        kinds = ["word"] * len(words) + ["class"] * len(CLASSES) + ["words"]
        return pd.DataFrame({"lang": lang, "kind": kinds, "key": [*(w.decode() for w in words), *CLASSES, ""],
                             "n": [*words.values(), *classes.tolist(), n_words]})

    for frame in frames:
        for lang, texts in frame.groupby("lang")["text"]:
            words, classes, n_words = Counter(), np.zeros(len(CLASSES), dtype=np.int64), 0
            for text in texts:
                raw = text.encode()
                found = raw.translate(ASCII_LOWER).split()
                n_words += len(found)
                classes += class_counts(raw)
                words.update(found)
                if len(words) > held:
                    yield part(lang, words, classes, n_words)
                    words, classes, n_words = Counter(), np.zeros(len(CLASSES), dtype=np.int64), 0
            yield part(lang, words, classes, n_words)


def language_references(docs: DataFrame, common_share: float = 0.002, language_words: int = 5000) -> Languages:
    """Count the reference histograms of every language over all documents.

    A common word has at least ``common_share`` of the language's words, so at most
    1 / common_share words of a language reach the driver.  A
    language needs ``language_words`` words, however large the others are: with fewer, its
    shares are too rough.  Documents without a language form one of their own.
    """
    rows = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), "text").where("text IS NOT NULL")
    counts = stored(
        rows.mapInPandas(_reference_counts, "lang string, kind string, key string, n long")
        .groupBy("lang", "kind", "key").agg(F.sum("n").alias("n")), "language-counts")
    sizes = counts.where("kind = 'words'").select("lang", F.col("n").alias("n_words"))
    sizes = sizes.where(F.col("n_words") >= language_words)
    found = (counts.join(sizes, "lang")
             .where((F.col("kind") == "class") | (F.col("kind") == "word") & (F.col("n") >= common_share * F.col("n_words")))
             .orderBy("lang", "kind", "key").toPandas())
    languages = Languages()
    for name, own in found.groupby("lang"):
        classes = own[own.kind == "class"].set_index("key").n.reindex(CLASSES, fill_value=0).to_numpy(float)
        common = own[own.kind == "word"]
        shares = common.n.to_numpy(float) / own.n_words.iloc[0]
        languages.names.append(name)
        languages.classes.append(classes / max(classes.sum(), 1))
        languages.words.append(([w.encode() for w in common.key], np.append(shares, 1 - shares.sum())))
    return languages


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Distance (base 2) of each row of counts from a reference distribution; empty rows are at 0."""
    total = counts.sum(axis=1, keepdims=True)
    own = np.divide(counts, total, out=np.tile(reference, (len(counts), 1)), where=total > 0)
    middle = (own + reference) / 2

    def divergence(p: np.ndarray) -> np.ndarray:
        ratio = np.divide(p, middle, out=np.ones_like(middle), where=p > 0)
        return (p * np.log2(ratio)).sum(axis=1)

    return np.sqrt(np.maximum(divergence(own) + divergence(np.broadcast_to(reference, own.shape)), 0) / 2)


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """Words that lie in a window of ``width`` words which the text holds at least twice."""
    windows = list(zip(*(words[k:] for k in range(width)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, until = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + width - max(until, start)
            until = start + width
    return covered


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "class_distance double, word_distance double, base_failed boolean, kept boolean")


def _measure(texts: pd.Series, known: np.ndarray, languages: Languages, rules: QualityRules) -> pd.DataFrame:
    rows, classes, commons = [], [], [[] for _ in languages.words]
    places = [{w: k for k, w in enumerate(common)} for common, _ in languages.words]
    for text in texts:
        raw = text.encode() if isinstance(text, str) else b""
        words = raw.split()
        lines = [line for line in raw.split(b"\n") if line.strip()]
        chars = len(text) - (len(raw) - len(raw.translate(None, SPACE))) if raw else 0
        rows.append((len(words), chars, len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
                     repeated_words(words)))
        classes.append(class_counts(raw))
        times = Counter(raw.translate(ASCII_LOWER).split())
        for place, common in zip(places, commons, strict=True):
            own = np.zeros(len(place) + 1)
            for word in place.keys() & times.keys():
                own[place[word]] = times[word]
            own[-1] = len(words) - own.sum()
            common.append(own)
    out = pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"], dtype="int64")
    nearest = np.zeros((2, len(texts)))
    if len(texts) and languages.classes:
        nearest[0] = np.min([jensen_shannon(np.array(classes, dtype=float), ref) for ref in languages.classes], axis=0)
        nearest[1] = np.min([jensen_shannon(np.array(own), ref)
                             for own, (_, ref) in zip(commons, languages.words, strict=True)], axis=0)
    out["class_distance"], out["word_distance"] = nearest
    n_chars = np.array([c.sum() for c in classes], dtype=np.int64)
    out["base_failed"] = (out.n_words < rules.min_words) | (100 * out.n_repeat_words > rules.max_repeated_pct * out.n_words)
    strange = (out.class_distance > rules.max_class_distance) & (n_chars >= rules.class_min_chars)
    strange |= (out.word_distance > rules.max_word_distance) & (out.n_words >= rules.word_min_words)
    out["kept"] = ~out.base_failed & ~(strange & known)
    return out


def quality_measures(languages: Languages, rules: QualityRules = QualityRules()):
    """A function of a text column and its language column that gives a struct of ``MEASURES``.

    A null text is an empty one: no words, so it fails ``min_words``.
    """

    @F.pandas_udf(MEASURES)
    def measures(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        known = langs.fillna("").isin(languages.names)
        return in_slices(texts, lambda part: _measure(part, known[part.index].to_numpy(), languages, rules))

    return measures.asNondeterministic()  # else Spark may run it once for each field
