"""Toxic spans by a linear-chain conditional random field over words.

Each word is tagged toxic or not.  A tag's weight comes from the word itself and from its
neighbours, and a transition weight ties neighbouring tags.  Forward-backward marginals give
every word's probability of being toxic; the document's score sums up those that stand out,
and words above one half are the offending spans.

The field is trained on labelled documents.  Their labels are turned into labelled tokens:
words, and beginnings of words, that turn up in toxic documents far more often than in others
are tagged toxic there.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.llm.words import in_slices

TRIM = b".,;:!?\"'()[]{}<>*#$%&|-_/\\"


@dataclass(frozen=True)
class TaggerSettings:
    """How the field is trained.

    ``max_documents`` bounds the labelled rows that are used, taken by a hash of their id, and
    ``max_characters`` their total length: of long texts fewer are taken, each of them whole, and
    none that alone makes up over a twentieth of it.  A word marks toxic text if a share ``min_share`` of
    toxic documents holds it (fewer may be copies of one text) and its rate there is ``min_ratio``
    times that elsewhere.  Beginnings of
    ``stems`` bytes count like words.  The field's weights are fitted on ``field_documents`` of the rows.
    """

    max_documents: int = 8_000
    max_characters: int = 40_000_000
    min_share: float = 0.02
    min_ratio: float = 6.0
    stems: tuple[int, ...] = (5, 6, 7, 8)
    field_documents: int = 1_000
    steps: int = 30
    rate: float = 0.3
    penalty: float = 1e-4


@dataclass(frozen=True)
class Tagger:
    """Weights of the tag "toxic" against "other" by word, and by the words before and after; all others share entry 0."""

    words: dict[bytes, int]  # beginnings of words end in an asterisk
    weights: np.ndarray  # (3, words): itself, the word before, the word after
    transitions: np.ndarray  # (2, 2)
    scale: tuple[float, float]  # document score: intercept and slope on the log of expected toxic words


def tagged_words(text: str | None) -> list[bytes]:
    """Lower-case words without the marks around them, which may be empty."""
    return [w.strip(TRIM) for w in text.lower().encode().split()] if isinstance(text, str) else []


def _multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of 2 x 2 matrices, shape (2, 2, n), scaled to a greatest entry of 1."""
    out = a[:, 0, None] * b[None, 0] + a[:, 1, None] * b[None, 1]
    return out / out.max(axis=(0, 1))


def prefix_products(steps: np.ndarray) -> np.ndarray:
    """Products of the first 1, 2, ... n matrices, up to a factor, by halving: linear work, no loop over words."""
    n = steps.shape[2]
    if n == 1:
        return steps
    pairs = prefix_products(_multiply(steps[:, :, 0 : n - 1 : 2], steps[:, :, 1:n:2]))
    out = np.empty_like(steps)
    out[:, :, 0] = steps[:, :, 0]
    out[:, :, 1::2] = pairs
    if n > 2:
        out[:, :, 2::2] = _multiply(pairs[:, :, : (n - 1) // 2], steps[:, :, 2::2])
    return out


def marginals(scores: np.ndarray, transitions: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over texts laid end to end.

    ``scores`` are log weights of "toxic" per word, ``first`` marks the first word of each text.
    Returns the probability of "toxic" per word, and that of each pair of tags (2, 2, n) for a
    word and the one before it (zero at the first word of a text).
    """
    n = len(scores)
    if not n:
        return np.zeros(0), np.zeros((2, 2, 0))
    own = np.stack([np.ones(n), np.exp(np.clip(scores, -30, 30))])
    step = np.where(first, 1.0, np.exp(transitions)[:, :, None]) * own[None]  # between texts all tags follow alike
    step /= step.max(axis=(0, 1))
    forward = prefix_products(step).sum(axis=0)
    forward /= forward.sum(axis=0)
    turned = step[:, :, :0:-1].transpose(1, 0, 2)
    backward = np.ones((2, n))
    if n > 1:
        backward[:, -2::-1] = prefix_products(turned).sum(axis=0)
    backward /= backward.sum(axis=0)
    both = forward * backward
    toxic = both[1] / both.sum(axis=0)
    pairs = np.zeros((2, 2, n))
    pairs[:, :, 1:] = forward[:, None, :-1] * step[:, :, 1:] * backward[None, :, 1:]
    pairs[:, :, 1:] /= pairs[:, :, 1:].sum(axis=(0, 1))
    pairs[:, :, first] = 0
    return toxic, pairs


def _neighbours(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Codes of each word, the one before and the one after (0 outside the text)."""
    before = np.concatenate([[0], codes[:-1]]) if len(codes) else codes
    after = np.concatenate([codes[1:], [0]]) if len(codes) else codes
    return np.stack([codes, np.where(first, 0, before), np.where(np.append(first[1:], True), 0, after)])


def _codes(texts: list[list[bytes]], words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The entry of each word, or of its longest known beginning, and which words are the first of a text."""
    lengths = sorted({len(w) - 1 for w in words if w.endswith(b"*")}, reverse=True)
    found = dict(words)
    for word in set().union(*texts) - words.keys() if lengths else ():
        for k in lengths:
            code = words.get(word[:k] + b"*")
            if code and len(word) >= k:
                found[word] = code
                break
    codes = np.array([found.get(w, 0) for own in texts for w in own], dtype=np.int64)
    first = np.zeros(len(codes), dtype=bool)
    first[np.cumsum([0, *map(len, texts)])[:-1][[len(own) > 0 for own in texts]]] = True
    return codes, first


def _toxic_words(toxic: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Expected toxic words of each text, of those that stand out: long texts don't add up faint doubts."""
    clear = np.where(toxic >= 0.1, toxic, 0.0)
    return np.diff(np.concatenate([[0.0], np.cumsum(clear)])[np.concatenate([[0], np.cumsum(counts)])])


def marking_words(texts: pd.Series, labels: np.ndarray, settings: TaggerSettings) -> set[bytes]:
    """Words, and beginnings of words (with an asterisk), that mark toxic documents."""

    def entries(text: str | None) -> set[bytes]:
        words = set(tagged_words(text)) - {b""}
        return words | {w[:k] + b"*" for w in words for k in settings.stems if len(w) > k}

    toxic, others, n = Counter(), Counter(), np.maximum(np.bincount(labels.astype(np.int64), minlength=2), 1)
    for text in texts[labels == 1]:
        toxic.update(entries(text))
    often = {w: k for w, k in toxic.items() if k >= max(2, settings.min_share * n[1])}
    for text in texts[labels == 0]:
        others.update(entries(text) & often.keys())
    marks = {w: k for w, k in often.items() if k / n[1] >= settings.min_ratio * (others[w] + 0.5) / n[0]}
    longer = {w[:-2] + b"*": k for w, k in marks.items() if w.endswith(b"*")}
    return {w for w, k in marks.items() if longer.get(w, 0) < k}  # not "idio*" beside "idiot*"


def _fit_field(split: list[list[bytes]], labels: np.ndarray, marks: set[bytes], words: dict[bytes, int],
               settings: TaggerSettings) -> tuple[np.ndarray, np.ndarray]:
    """Weights and transitions by gradient ascent on the log likelihood of the labelled tokens.

    Starts at the log odds of each word, so few steps are left for neighbours and transitions.
    """
    codes, first = _codes(split, words)
    marked = np.array([False, *(w in marks for w in words)])
    tag = (marked[codes] & np.repeat(labels.astype(bool), [len(own) for own in split])).astype(np.int64)
    around, size = _neighbours(codes, first), len(words) + 1
    toxic, all_of = np.bincount(codes, tag, size), np.bincount(codes, minlength=size)
    weights, transitions = np.zeros((3, size)), np.zeros((2, 2))
    weights[0] = np.log((toxic + 0.01) / (all_of - toxic + 1.0))
    inner, true_pairs = np.flatnonzero(~first), np.zeros((2, 2))
    np.add.at(true_pairs, (tag[inner - 1], tag[inner]), 1)
    seen = [np.zeros_like(weights), np.zeros_like(transitions)]
    starts, likely = np.flatnonzero(first), np.zeros(len(codes))
    blocks = np.unique(starts[np.searchsorted(starts, np.arange(0, len(codes), 100_000), side="right") - 1])
    for _ in range(settings.steps if len(codes) else 0):
        scores, pairs = sum(weights[k][around[k]] for k in range(3)), np.zeros((2, 2))
        for start, stop in zip(blocks, [*blocks[1:], len(codes)], strict=True):  # whole texts, for bounded memory
            likely[start:stop], own = marginals(scores[start:stop], transitions, first[start:stop])
            pairs += own.sum(axis=2)
        slope = [np.stack([np.bincount(around[k], tag - likely, size) for k in range(3)]), true_pairs - pairs]
        for value, grade, past in zip((weights, transitions), slope, seen, strict=True):
            grade = grade / len(labels) - settings.penalty * value
            past += grade**2
            value += settings.rate * grade / np.sqrt(past + 1e-6)
    return weights, transitions


def fit_tagger(texts: pd.Series, labels: np.ndarray, settings: TaggerSettings = TaggerSettings()) -> Tagger:
    """Train on labelled texts; without any toxic one, all scores are equally low."""
    texts = texts.reset_index(drop=True)
    marks = marking_words(texts, labels, settings)
    common = Counter(w for text in texts for w in tagged_words(text)).most_common(300)
    words = {w: k + 1 for k, w in enumerate(sorted(marks | {w for w, _ in common} - {b""}))}
    part = np.argsort(-labels, kind="stable")  # all toxic ones at most up to a half
    part = np.concatenate([part[: settings.field_documents // 2], part[::-1][: settings.field_documents // 2]])
    part = np.unique(part)
    weights, transitions = _fit_field([tagged_words(text) for text in texts[part]], labels[part], marks, words, settings)
    unscaled = Tagger(words, weights, transitions, (0.0, 0.0))
    expected = in_slices(texts, lambda own: _expected(own, unscaled), chars=500_000).expected
    return Tagger(words, weights, transitions, _fit_scale(expected.to_numpy(), labels))


def _expected(texts: pd.Series, tagger: Tagger) -> pd.DataFrame:
    return pd.DataFrame({"expected": _toxic_words(*_tagged([tagged_words(text) for text in texts], tagger))})


def _tagged(split: list[list[bytes]], tagger: Tagger) -> tuple[np.ndarray, np.ndarray]:
    """The probability of every word, and the number of words of each text."""
    codes, first = _codes(split, tagger.words)
    around = _neighbours(codes, first)
    toxic, _ = marginals(sum(tagger.weights[k][around[k]] for k in range(3)), tagger.transitions, first)
    return toxic, np.array([len(own) for own in split], dtype=np.int64)


def _signal(expected: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(expected, 0) + 0.05)


def _fit_scale(expected: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the expected number of toxic words, by Newton steps."""
    x = np.stack([np.ones(len(labels)), _signal(expected)], axis=1)
    b = np.zeros(2)
    for _ in range(25 if len(labels) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        b += np.linalg.solve(hessian, x.T @ (labels - p) - 1e-3 * b)
    return float(b[0]), max(float(b[1]), 0.0)


def labelled_sample(docs: DataFrame, labels: DataFrame, settings: TaggerSettings = TaggerSettings()) -> pd.DataFrame:
    """Whole texts with their label ``toxic``, bounded in number and total length; rows without text or label are left out."""
    labels = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.max_documents)
    rows = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sizes = rows.groupBy("doc_id").agg(F.sum(F.length("text")).alias("size")).where(F.col("size") * 20 <= settings.max_characters)
    total = F.sum("size").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))  # over max_documents rows at most
    fitting = sizes.select("doc_id", total.alias("total")).where(F.col("total") <= settings.max_characters).select("doc_id")
    return rows.join(F.broadcast(fitting), "doc_id").orderBy("doc_id", "text").limit(settings.max_documents).toPandas()


def _score(texts: pd.Series, tagger: Tagger) -> pd.DataFrame:
    split = [tagged_words(text) for text in texts]
    toxic, counts = _tagged(split, tagger)
    intercept, slope = tagger.scale
    score = 1 / (1 + np.exp(-np.clip(intercept + slope * _signal(_toxic_words(toxic, counts)), -30, 30)))
    ends, spans = np.cumsum(counts), [[] for _ in split]
    over = np.flatnonzero(toxic > 0.5)
    for owner, place in zip(np.searchsorted(ends, over, side="right"), over, strict=True):
        spans[owner].append(int(place - ends[owner] + counts[owner]))
    return pd.DataFrame({"score": score, "toxic_words": spans})


def toxicity(tagger: Tagger):
    """A function of a text column: struct of score (0 to 1) and toxic_words (their places among the text's words).

    Whole texts are tagged.  An empty or null text has no toxic word, hence the lowest score.
    """

    @F.pandas_udf("score double, toxic_words array<int>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        return in_slices(texts, lambda part: _score(part, tagger))

    return scored.asNondeterministic()  # else Spark may run it once for each field
