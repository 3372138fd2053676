"""Positional inverted index of a corpus, and its overlap with benchmark texts.

The index is split by documents: a segment holds the postings of its own texts, term by
term, as places of words in the segment.  A phrase is looked up in every segment from its
rarest term on: the places of each further term, less its offset in the phrase, must meet
those that are left.  All phrases of a test set are intersected together.  Segments need no shuffle, and one term's postings never meet in one task.

Words are lower-cased (A to Z) runs of ASCII letters, digits and all characters beyond ASCII.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.llm.storage import new_folder, stored

SEGMENT_CHARS = 1_200_000
SEGMENT = ("segment long, doc_ids array<bigint>, starts array<int>, n_words int, terms binary, "
           "first binary, places binary")
PLACE = "<u4"
# A segment is a megabyte or more: unless sizes are checked after each row, a hundred are compressed as one page in memory.
SIZE_CHECKS = {"parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1"}


def _word_bytes() -> bytes:
    """For each byte: itself in a word, in lower case, or a space."""
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    for code in b"0123456789abcdefghijklmnopqrstuvwxyz":
        table[code] = code
    for code in b"ABCDEFGHIJKLMNOPQRSTUVWXYZ":
        table[code] = code + 32
    return bytes(table)


WORD_BYTES = _word_bytes()


def index_words(text: str | None) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split() if isinstance(text, str) else []


def _segment(name: int, doc_ids: list, texts: list[list[bytes]]) -> pd.DataFrame:
    words = np.empty(sum(map(len, texts)), dtype=object)
    words[:] = [w for own in texts for w in own]
    codes, terms = pd.factorize(words)
    places = np.argsort(codes, kind="stable")
    first = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=len(terms)))])
    starts = np.cumsum([0, *map(len, texts[:-1])])
    return pd.DataFrame([{"segment": name, "doc_ids": doc_ids, "starts": starts, "n_words": len(words),
                          "terms": b" ".join(terms), "first": first.astype(PLACE).tobytes(),
                          "places": places.astype(PLACE).tobytes()}])


def _segments(frames: Iterator[pd.DataFrame], chars: int) -> Iterator[pd.DataFrame]:
    name, doc_ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
    for frame in frames:
        for doc_id, text in zip(frame.doc_id, frame.text, strict=True):
            doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
            texts.append(index_words(text))
            size += len(text) if isinstance(text, str) else 0
            if size >= chars:
                yield _segment(name, doc_ids, texts)
                name, doc_ids, texts, size = name + 1, [], [], 0
    if doc_ids:
        yield _segment(name, doc_ids, texts)


def build_index(docs: DataFrame, path: str, chars: int = SEGMENT_CHARS) -> None:
    """Write the postings of every whole text (null: no words), in segments of about ``chars`` characters."""
    rows = docs.select(docs.doc_id.cast("long").alias("doc_id"), docs.text)
    rows.mapInPandas(lambda frames: _segments(frames, chars), SEGMENT).write.options(**SIZE_CHECKS).parquet(path)


def indexed_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per indexed document: segment, place (of its first word there), document (number there), doc_id, n_words."""
    rows = spark.read.schema(SEGMENT).parquet(path).select("segment", "doc_ids", "starts", "n_words")
    stop = F.expr("coalesce(try_element_at(starts, document + 2), n_words)")
    return (rows.select("*", F.posexplode("doc_ids").alias("document", "doc_id"))
            .select("segment", "document", "doc_id", (stop - F.expr("starts[document]")).cast("long").alias("n_words")))


class Phrases:
    """Named phrases that are looked up together: places of their terms in one vocabulary, by length."""

    def __init__(self, asked: list[tuple[int, list[bytes]]]):
        self.vocabulary = list(dict.fromkeys(term for _, terms in asked for term in terms))
        code, groups = {term: k for k, term in enumerate(self.vocabulary)}, defaultdict(list)
        for name, terms in asked:
            if terms:
                groups[len(terms)].append((name, [code[term] for term in terms]))
        self.by_length = [(np.array([name for name, _ in own]), np.array([codes for _, codes in own]))
                          for own in groups.values()]


class Postings:
    """One segment, opened for lookups."""

    def __init__(self, row):
        self.first = np.frombuffer(row.first, PLACE).astype(np.int64)
        self.places = np.frombuffer(row.places, PLACE).astype(np.int64)
        self.terms = {term: k for k, term in enumerate(row.terms.split())}
        self.starts, self.n_words = np.asarray(row.starts), row.n_words

    @cached_property
    def sorted_postings(self) -> np.ndarray:
        """The lists of all terms in one: ascending by term, then by place."""
        return np.repeat(np.arange(len(self.terms)), np.diff(self.first)) * self.n_words + self.places

    def of(self, term: bytes) -> np.ndarray:
        k = self.terms[term]
        return self.places[self.first[k] : self.first[k + 1]]

    def document(self, places: np.ndarray) -> np.ndarray:
        """The document of each place: the last that starts there or before (empty ones hold no place)."""
        return np.searchsorted(self.starts, places, side="right") - 1

    def rarest_first(self, terms: list[bytes]) -> list[tuple[int, np.ndarray]] | None:
        """Offsets in the phrase with their postings, shortest first; None if a term is missing."""
        if any(term not in self.terms for term in terms):
            return None
        return sorted(((k, self.of(term)) for k, term in enumerate(terms)), key=lambda x: len(x[1]))

    def phrases(self, asked: Phrases, candidates: int = 500_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Names of phrases and the places where their terms follow one another inside one document.

        All phrases are looked up together, about ``candidates`` postings of their rarest terms at a time.
        """
        own = np.array([self.terms.get(term, -1) for term in asked.vocabulary], dtype=np.int64)
        for names, codes in asked.by_length:
            terms = own[codes]
            known = (terms >= 0).all(axis=1)
            names, terms = names[known], terms[known]
            counts = self.first[terms + 1] - self.first[terms]
            order = np.argsort(counts, axis=1, kind="stable")
            part = np.cumsum(counts.min(axis=1)) // candidates if len(terms) else counts[:, 0]
            for k in np.unique(part):
                here = part == k
                row, starts = self._intersected(terms[here], order[here])
                yield names[here][row], starts

    def _intersected(self, terms: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``terms`` with the starts of their matches; ``order`` has their offsets, rarest term first."""
        rarest, width = terms[np.arange(len(terms)), order[:, 0]], terms.shape[1]
        n = self.first[rarest + 1] - self.first[rarest]
        row = np.repeat(np.arange(len(terms)), n)
        posting = np.arange(len(row)) + np.repeat(self.first[rarest] - np.cumsum(n) + n, n)
        starts = self.places[posting] - order[row, 0]
        inside = (starts >= 0) & (starts + width <= self.n_words)
        row, starts = row[inside], starts[inside]
        for k in range(1, width):
            place = starts + order[row, k]
            wanted = terms[row, order[row, k]] * self.n_words + place
            met = self.sorted_postings[np.minimum(np.searchsorted(self.sorted_postings, wanted), self.n_words - 1)] == wanted
            row, starts = row[met], starts[met]
        whole = self.document(starts) == self.document(starts + width - 1)
        return row[whole], starts[whole]

    def near(self, terms: list[bytes], span: int) -> np.ndarray:
        """Places of the rarest term with every other term at most ``span`` words away in the same document."""
        lists = self.rarest_first(terms)
        if not lists:
            return self.places[:0]
        found = lists[0][1]
        own = self.document(found)
        low = np.maximum(found - span, self.starts[own])
        high = np.minimum(found + span, np.append(self.starts, self.n_words)[own + 1] - 1)
        for _, places in lists[1:]:
            at = np.searchsorted(places, low)
            near = (at < len(places)) & (places[np.minimum(at, len(places) - 1)] <= high)
            found, low, high = found[near], low[near], high[near]
        return found


MATCH = "segment long, document int, phrase long, place int"


def _matches(frames: Iterator[pd.DataFrame], asked: list[tuple[int, list[bytes]]], span: int | None) -> Iterator[pd.DataFrame]:
    phrases = Phrases(asked) if span is None else None
    for frame in frames:
        for row in frame.itertuples(index=False):
            postings = Postings(row)
            found = postings.phrases(phrases) if phrases else ((name, postings.near(terms, span)) for name, terms in asked)
            for names, places in found:
                if len(places):
                    own = postings.document(places)
                    yield pd.DataFrame({"segment": row.segment, "document": own, "phrase": names,
                                        "place": places - postings.starts[own]})


def search(spark: SparkSession, path: str, phrases: DataFrame, span: int | None = None, block: int = 100_000) -> DataFrame:
    """Every match of phrases (phrase long, terms array<string>) in the index: segment, document, phrase, place.

    Without ``span``, a match is the exact phrase and ``place`` its first word in the document;
    with it, all terms lie at most ``span`` words from the rarest one, whose place is given.
    Phrases reach the segments ``block`` at a time, so any number of them can be asked for.
    """
    index = spark.read.schema(SEGMENT).parquet(path)
    rows = ((row.phrase, [t.encode() for t in row.terms]) for row in phrases.toLocalIterator())
    found = spark.createDataFrame([], MATCH)
    while asked := list(islice(rows, block)):
        found = found.unionAll(index.mapInPandas(lambda frames, asked=asked: _matches(frames, asked, span), MATCH))
    return found


def _windows(frames: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for item, text in zip(frame.item_id, frame.text, strict=True):
            words = [w.decode() for w in index_words(text)]
            rows += [(item, words[k : k + width]) for k in range(max(len(words) - width, 0) + 1) if words]
        yield pd.DataFrame(rows, columns=["item_id", "terms"])


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """Which words of each document lie in a passage of ``width`` words that a benchmark item holds too.

    An item of fewer words is one passage as a whole; one without words (or a null text) has
    none.  Returns one row per document row: doc_id, n_words, n_hit (words inside any such
    passage) and items (ids of the items, as strings in their order; items without an id
    count as hits but aren't named).
    """
    spark, path = docs.sparkSession, new_folder(docs.sparkSession, "phrase-index")
    build_index(docs, path)
    items = benchmark.select(benchmark.item_id.cast("string").alias("item_id"), benchmark.text)
    windows = items.mapInPandas(lambda frames: _windows(frames, width), "item_id string, terms array<string>")
    windows = stored(windows.distinct().withColumn("phrase", F.xxhash64("terms")), "benchmark-windows")
    phrases = windows.groupBy("phrase").agg(F.first("terms").alias("terms"))
    found = stored(search(spark, path, phrases), "benchmark-matches")
    sizes = windows.groupBy("phrase").agg(F.first(F.size("terms")).alias("size"))
    document = ["segment", "document"]
    before = Window.partitionBy(*document).orderBy("place", "stop").rowsBetween(Window.unboundedPreceding, -1)
    stop = (F.col("place") + F.col("size")).alias("stop")
    hits = (found.join(sizes, "phrase").select(*document, "place", stop)
            .withColumn("new", F.col("stop") - F.greatest("place", F.coalesce(F.max("stop").over(before), F.lit(0))))
            .groupBy(*document).agg(F.sum(F.greatest("new", F.lit(0))).alias("n_hit")))
    named = (found.select(*document, "phrase").join(windows.select("phrase", "item_id"), "phrase")
             .groupBy(*document).agg(F.sort_array(F.collect_set("item_id")).alias("items")))
    return (indexed_documents(spark, path).join(hits, document, "left").join(named, document, "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
