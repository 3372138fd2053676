"""Personal data in texts: exact patterns, and further spans by weak supervision.

E-mail and IP addresses, payment card and international phone numbers are found by their form
alone.  Local phone numbers, national ids and access keys have looser forms, so every candidate
is judged by labelers that each vote yes, no or nothing: a strict form (regex), a trigger word
shortly before (gazetteer), and the marks around it (context).  Nothing is labelled by hand.
Expectation-maximisation over the votes in the whole corpus estimates how reliable each labeler
is, and its posteriors train a logistic classifier on votes and shape, which decides.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.words import in_slices

Span = tuple[str, int, int]

# A run that can't begin a match is passed over as a whole (possessive), so long runs take linear time.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
KINDS = ("email", "ip", "card", "phone", "key", "local_phone", "national_id")

CANDIDATES = {
    "key": re.compile(r"(?<![A-Za-z0-9_])[A-Za-z0-9_+/-]{16,}+"),  # with a digit and a letter, see candidates
    "local_phone": re.compile(r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![0-9]|[.-][0-9])"),
    "national_id": re.compile(r"(?<![0-9.-])[0-9]{3}[\x20-][0-9]{2}[\x20-][0-9]{4}(?![0-9]|[.-][0-9])"),
}
STRICT = {
    "key": re.compile(r"[0-9a-f]{24,}|(?:sk|pk|ghp|xox[a-z]|AKIA)[A-Za-z0-9_-]{12,}"),
    "local_phone": re.compile(r"\([0-9]{3}\)[\x20-]?[0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}"),
    "national_id": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
}
#: Words that announce each kind.
TRIGGERS = {
    "key": re.compile(r"\b(?:api|auth|bearer|credential|key|passwd|password|pwd|secret|token)\b", re.IGNORECASE),
    "local_phone": re.compile(r"\b(?:call|cell|contact|fax|mobile|phone|tel|telephone)\b", re.IGNORECASE),
    "national_id": re.compile(r"\b(?:id|identity|national|passport|security|social|ssn)\b", re.IGNORECASE),
}
#: A key of strict form at the end of a longer run, such as "Token-ghp_..."; no + or / may follow its start.
KEY_AT_END = re.compile(rf"(?<![A-Za-z0-9_])(?:{STRICT['key'].pattern})\Z")
VOTES = ("form", "word", "marks")
SHAPES = ("long", "mixed")


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    total = 0
    for k, digit in enumerate(reversed(digits)):
        n = int(digit) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def exact_spans(text: str) -> list[Span]:
    """Spans that their form alone decides, leftmost and without overlap within a kind."""
    found: list[Span] = []
    if "@" in text:
        found += [("email", m.start(), m.end()) for m in EMAIL.finditer(text) if m[1]]
    if "." in text:
        found += [("ip", m.start(), m.end()) for m in IP.finditer(text)
                  if m[1] and all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        if 14 <= len(number := _digits(m[0])) <= 19 and luhn(number):
            found.append(("card", m.start(), m.end()))
    if "+" in text:
        found += [("phone", m.start(), m.end()) for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return found


def _key_start(run: str) -> int:
    """Where the key in a run of key characters begins: at a strict form that ends the run, else at its start."""
    found = KEY_AT_END.search(run, max(run.rfind("+"), run.rfind("/")) + 1)
    return found.start() if found else 0


def candidates(text: str, taken: list[Span]) -> Iterator[tuple[Span, tuple[int, ...]]]:
    """Candidate spans outside those taken, with votes (1 yes, -1 no, 0 nothing) and shape (0 or 1)."""
    taken = list(taken)
    for kind, pattern in CANDIDATES.items():  # spans of one pattern never overlap
        taken.sort(key=lambda span: span[1])
        starts, reach = [a for _, a, _ in taken], list(accumulate((b for _, _, b in taken), max))
        for m in pattern.finditer(text):
            start, end = m.span()
            if kind == "key" and not (re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])):
                continue
            before_end = bisect_left(starts, end)
            if before_end and reach[before_end - 1] > start:
                continue
            taken.append((kind, start, end))
            own = start + _key_start(m[0]) if kind == "key" else start
            before, after = text[max(0, own - 30) : own], text[end : end + 2]
            marks = bool(re.search(r"[=:]\s*[\"'(]?$", before))
            yield (kind, start, end), (
                1 if STRICT[kind].fullmatch(text, own, end) else -1,
                1 if TRIGGERS[kind].search(before) else 0,
                1 if marks else -1 if re.match(r"[\w/]", after) or re.search(r"[\w/]$", before) else 0,
                int(end - start >= 24), int(bool(re.search("[A-Za-z]", m[0])) and len(set(m[0])) >= 8))


@dataclass(frozen=True)
class SpanClassifier:
    """Weights of the features of a span for each kind: constant, votes, shapes."""

    weights: dict[str, np.ndarray]

    def accepts(self, kind: str, features: tuple[int, ...]) -> bool:
        return kind in self.weights and float(self.weights[kind] @ np.array([1.0, *features])) > 0


def estimate_truth(votes: np.ndarray, counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """Posterior of "yes" for each row of votes, by expectation-maximisation over labeler reliabilities.

    Labelers count as independent given the truth; each has its own rates of yes, no and
    nothing for true and for false spans.  Starts from their majority, one false span for each
    true one, and keeps a little of that start as a prior.
    """
    start = 1 / (1 + np.exp(-2.0 * votes.sum(axis=1)))
    posterior = start
    for _ in range(steps):
        log_odds = np.log((counts @ posterior + 1) / (counts @ (1 - posterior) + 1))
        log_odds = np.full(len(votes), log_odds)
        for k in range(votes.shape[1]):
            for vote in (-1, 0, 1):
                own = votes[:, k] == vote
                yes = (counts[own] @ posterior[own] + 1 + (vote == 1)) / (counts @ posterior + 4)
                no = (counts[own] @ (1 - posterior[own]) + 1 + (vote == -1)) / (counts @ (1 - posterior) + 4)
                log_odds[own] += np.log(yes / no)
        posterior = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return posterior


def _logistic(features: np.ndarray, target: np.ndarray, counts: np.ndarray) -> np.ndarray:
    x = np.hstack([np.ones((len(features), 1)), features])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (counts * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
        weights += np.linalg.solve(hessian, x.T @ (counts * (target - p)) - 0.1 * weights)
    return weights


def _patterns(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        found = Counter()
        for text in frame.text:
            if re.search("[0-9]", text):
                found.update((span[0], *features) for span, features in candidates(text, exact_spans(text)))
        yield pd.DataFrame([(*key, n) for key, n in found.items()], columns=["kind", *VOTES, *SHAPES, "n"])


def train_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Learn from the votes on all candidates of the corpus.

    Only counts of vote patterns reach the driver: at most 108 for each kind, however many texts there are.
    """
    columns = ["kind", *VOTES, *SHAPES]
    schema = "kind string, " + ", ".join(f"{c} int" for c in columns[1:]) + ", n long"
    patterns = (docs.select("text").where("text IS NOT NULL").mapInPandas(_patterns, schema)
                .groupBy(columns).agg(F.sum("n").alias("n")).orderBy(columns).toPandas())
    weights = {}
    for kind, own in patterns.groupby("kind"):
        counts, features = own.n.to_numpy(float), own[[*VOTES, *SHAPES]].to_numpy(float)
        weights[kind] = _logistic(features, estimate_truth(features[:, : len(VOTES)], counts), counts)
    return SpanClassifier(weights)


def personal_spans(text: str | None, classifier: SpanClassifier) -> tuple[list[Span], list[Span]]:
    """Exact spans, and all spans; both by start, then in the order of KINDS."""
    if not isinstance(text, str) or not re.search("[0-9@]", text):
        return [], []
    def order(span: Span) -> tuple[int, int]:
        return span[1], KINDS.index(span[0])

    exact = sorted(exact_spans(text), key=order)
    more = [span for span, features in candidates(text, exact) if classifier.accepts(span[0], features)]
    return exact, sorted(exact + more, key=order)


def redact(text: str | None, classifier: SpanClassifier) -> str | None:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first counts, and all are covered."""
    _, spans = personal_spans(text, classifier)
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if spans else text


def find_personal_data(classifier: SpanClassifier):
    """A function of a text column: arrays of exact and of all spans (kind, start, end; code points, end exclusive)."""
    span = "array<struct<kind: string, start: int, end: int>>"

    @F.pandas_udf(f"exact {span}, spans {span}")
    def found(texts: pd.Series) -> pd.DataFrame:
        def work(part: pd.Series) -> pd.DataFrame:
            rows = [personal_spans(text, classifier) for text in part]
            named = [[[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans] for spans in row] for row in rows]
            return pd.DataFrame(named, columns=["exact", "spans"])
        return in_slices(texts, work)

    return found.asNondeterministic()  # else Spark may run it once for each field


def redact_personal_data(classifier: SpanClassifier):
    """A function of a text column that replaces all spans by their kind."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: redact(text, classifier))

    return redacted
