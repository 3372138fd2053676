"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

Documents with equal shingle sets form one class from the start, so copies are never
compared.  Classes that share a band of their MinHash signatures are candidates.  A pair's
signatures are compared a batch at a time, and it is dropped once the posterior probability
that its similarity reaches the threshold falls under ``miss``; the survivors are verified
on their full sets.

A band shared by many classes isn't expanded into all its pairs: each class is compared with
the band's first one, and links are joined into components.  Only classes that are still in
different components are compared after that, block by block, so that Spark moves blocks of
signatures in place of pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.components import connected_components
from churnkit.llm.storage import stored
from churnkit.llm.words import split_words, window_hashes, word_hashes


@dataclass(frozen=True)
class Similarity:
    """What counts as near: shingles of ``width`` words, Jaccard similarity of ``percent`` or more.

    ``bands`` of ``rows`` MinHash values miss a pair at 80 % with probability 3e-6.
    """

    width: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 5
    batch: int = 32
    miss: float = 1e-6
    lower: bool = True


def shingle_sets(texts: pd.Series, near: Similarity) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle, one without words has none."""
    words, counts = split_words(texts, near.lower)
    hashes, sets, at = word_hashes(words), [], 0
    for n in counts:
        own = hashes[at : at + n]
        sets.append(np.unique(window_hashes(own, min(near.width, n))) if n else own)
        at += n
    return sets


def signatures(sets: list[np.ndarray], near: Similarity) -> np.ndarray:
    """MinHash signatures of non-empty sets, one row each."""
    draw = np.random.default_rng(20)
    size = near.bands * near.rows
    factors = draw.integers(1, 2**32, size, dtype=np.uint32) | np.uint32(1)
    shifts = draw.integers(0, 2**32, size, dtype=np.uint32)
    out = np.empty((len(sets), size), dtype=np.uint32)
    if sets:
        starts = np.cumsum([0, *map(len, sets[:-1])])
        items = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        for k in range(size):
            out[:, k] = np.minimum.reduceat(items * factors[k] + shifts[k], starts)
    return out


def pack_set(own: np.ndarray) -> bytes:
    """The upper 40 bits of sorted hashes; two unequal shingles of a pair of texts hardly ever share them."""
    return np.ascontiguousarray((own >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]).tobytes()


def unpack_set(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 5, 8), dtype=np.uint8)
    out[:, :5] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return out.view("<u8").ravel()


def _parts(frames: Iterator[pd.DataFrame], chars: int = 2_000_000) -> Iterator[pd.DataFrame]:
    for frame in frames:
        size = frame.text.str.len().fillna(0).astype("int64").cumsum()
        yield from (part.reset_index(drop=True) for _, part in frame.groupby((size // chars).to_numpy(), sort=False))


def _classes(frames: Iterator[pd.DataFrame], near: Similarity) -> Iterator[pd.DataFrame]:
    for frame in _parts(frames):
        sets = shingle_sets(frame.text, near)
        full = [k for k, own in enumerate(sets) if len(own)]
        bands = signatures([sets[k] for k in full], near).reshape(len(full), near.bands, near.rows)
        keys = np.arange(near.bands, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, 0]
        for k in range(1, near.rows):
            keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F) + bands[:, :, k]
        held = dict(zip(full, keys.view(np.int64), strict=True))
        yield pd.DataFrame({"doc_id": frame.doc_id, "n_shingles": [len(own) for own in sets],
                            "class": [hashlib.md5(own.tobytes()).digest() if len(own) else None for own in sets],
                            "bands": [held.get(k) for k in range(len(sets))]})


def _sketches(frames: Iterator[pd.DataFrame], near: Similarity) -> Iterator[pd.DataFrame]:
    for frame in _parts(frames):
        sets = shingle_sets(frame.text, near)
        own = [k for k, s in enumerate(sets) if len(s) and hashlib.md5(s.tobytes()).digest() == frame["class"][k]]
        yield pd.DataFrame({"node": frame.node[own], "heads": frame["heads"][own], "signature": [s.tobytes() for s in signatures([sets[k] for k in own], near)],
                            "shingles": [pack_set(sets[k]) for k in own]}).assign(size=lambda rows: rows.shingles.map(len))


def fewest_matches(near: Similarity) -> list[tuple[int, int]]:
    """After each batch: the values compared, and the matches under which a pair is dropped.

    With a uniform prior, m matches of n leave P(similarity >= t) = P(Binomial(n + 1, t) <= m).
    """
    out, t = [], near.percent / 100
    for n in range(near.batch, near.bands * near.rows + 1, near.batch):
        below, m = 0.0, -1
        while below < near.miss:
            m += 1
            below += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        out.append((n, m))
    return out


def likely_similar(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray, near: Similarity) -> np.ndarray:
    """Which pairs of signatures left[a[k]], right[b[k]] survive every batch."""
    alive, matches, done = np.arange(len(a)), np.zeros(len(a), dtype=np.int64), 0
    for n, fewest in fewest_matches(near):
        matches[alive] += (left[a[alive], done:n] == right[b[alive], done:n]).sum(axis=1)
        alive, done = alive[matches[alive] >= fewest], n
    return alive


def _rows(signatures: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint32).reshape(len(signatures), -1)


def similar(a: bytes, b: bytes, near: Similarity) -> bool:
    """The exact test on two packed sets."""
    one, other = unpack_set(a), unpack_set(b)
    both = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * both >= near.percent * (len(one) + len(other) - both)


def _verified(frames: Iterator[pd.DataFrame], near: Similarity) -> Iterator[pd.DataFrame]:
    for frame in frames:
        if len(frame):
            own = np.arange(len(frame))
            alive = likely_similar(_rows(list(frame.signature_a)), _rows(list(frame.signature_b)), own, own, near)
            yield frame[["a", "b"]].iloc[[k for k in alive if similar(frame.shingles_a[k], frame.shingles_b[k], near)]]


def _head_links(sketches: DataFrame, near: Similarity) -> DataFrame:
    """Links (a, b) between each node and the first nodes of its bands; only one side's sketch moves."""
    own = sketches.select(F.explode("heads").alias("a"), *(F.col(c).alias(d) for c, d in (
        ("node", "b"), ("signature", "signature_b"), ("shingles", "shingles_b"))))
    heads = sketches.select(F.col("node").alias("a"), F.col("signature").alias("signature_a"), F.col("shingles").alias("shingles_a"))
    return stored(own.join(heads, "a").mapInPandas(lambda frames: _verified(frames, near), "a long, b long"), "links")


def _block_links(frames: Iterator[pd.DataFrame], near: Similarity, verify: bool) -> Iterator[pd.DataFrame]:
    """Links between two blocks, one for each two components; without ``verify``, the members of likely pairs."""
    for frame in frames:
        for row in frame.itertuples(index=False):
            left, right = _rows([x["signature"] for x in row.block_a]), _rows([x["signature"] for x in row.block_b])
            root_a, root_b = (np.array([x["root"] for x in block]) for block in (row.block_a, row.block_b))
            links: dict[tuple[int, int], tuple[int, int]] = {}
            likely: set[int] = set()
            for at in range(0, len(left), 64):
                a, b = np.nonzero(root_a[at : at + 64, None] != root_b)
                a += at
                alive = likely_similar(left, right, a, b, near)
                a, b = a[alive], b[alive]
                same = (left[a] == right[b]).reshape(len(a), near.bands, near.rows).all(axis=2)
                here = np.flatnonzero(same.argmax(axis=1) == row.number) if len(a) else []  # not again in each band that they share
                if not verify:
                    likely.update(row.block_a[k]["node"] for k in np.unique(a[here]))
                    likely.update(row.block_b[k]["node"] for k in np.unique(b[here]))
                    continue
                for one, other in zip(a[here], b[here], strict=True):
                    key, x, y = (root_a[one], root_b[other]), row.block_a[one], row.block_b[other]
                    if key not in links and similar(x["shingles"], y["shingles"], near):
                        links[key] = x["node"], y["node"]
            yield pd.DataFrame(list(links.values()) if verify else [(row.band, node) for node in likely], columns=["a", "b"])


def _compared(members: DataFrame, sketches: DataFrame, near: Similarity, verify: bool, block: int = 256, unit: int = 32768) -> DataFrame:
    """Compare members of a band that have different roots (members: number and key of the band, node, root, size).

    Where full sets are moved, each ``unit`` bytes of one count as a member more, so blocks of long texts stay small.

    A component with over ``block`` members in a band is cut into blocks of its own, which
    aren't compared with one another; the members of all smaller ones are mixed in blocks.
    """
    weight = F.expr(f"1 + size div {unit}") if verify else F.lit(1)
    own = members.groupBy("band", "root").agg(F.sum(weight).alias("n"))
    own = own.withColumn("part", F.when(F.col("n") > block, F.col("root")).otherwise(-1))
    parts = own.groupBy("band", "part").agg(F.sum("n").alias("n"))
    dealt = (members.join(own.select("band", "root", "part"), ["band", "root"]).join(parts, ["band", "part"])
             .withColumn("at", F.expr(f"pmod(xxhash64(node), div(n, {block}) + 1)")))
    columns = ["node", "signature", *(["shingles"] if verify else [])]
    blocks = (dealt.join(sketches.select(columns), "node").groupBy("band", "part", "at")
              .agg(F.first("number").alias("number"), F.collect_list(F.struct("root", *columns)).alias("block")))
    blocks = stored(blocks, "sketch-blocks")
    a = blocks.select("band", "number", F.col("part").alias("part_a"), F.col("at").alias("at_a"), F.col("block").alias("block_a"))
    b = blocks.select("band", F.col("part").alias("part_b"), F.col("at").alias("at_b"), F.col("block").alias("block_b"))
    pairs = a.join(b, "band").where("part_a < part_b OR part_a = -1 AND part_b = -1 AND at_a <= at_b")
    return pairs.select("band", "number", "block_a", "block_b").mapInPandas(
        lambda frames: _block_links(frames, near, verify), "a long, b long")


def _links_apart(members: DataFrame, sketches: DataFrame, near: Similarity) -> DataFrame:
    """Links (a, b) between components that share a band.

    Signatures alone are compared first; full sets then move for the members of likely pairs.
    """
    bands = members.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band")
    members = stored(members.join(bands, "band").join(sketches.select("node", "size"), "node"), "open-bands")
    likely = _compared(members, sketches, near, verify=False).toDF("band", "node").distinct()
    return _compared(stored(members.join(likely, ["band", "node"]), "likely-members"), sketches, near, verify=True)


def near_duplicates(docs: DataFrame, near: Similarity = Similarity()) -> DataFrame:
    """The group of every document row: doc_id, n_shingles, component_id (smallest doc_id it reaches by links).

    Documents without words (or with a null text) are linked with nothing.  A null doc_id
    counts as larger than any other; a group of such documents alone has a null component.
    """
    rows = docs.select(docs.doc_id.cast("long").alias("doc_id"), docs.text)
    found = stored(rows.mapInPandas(lambda frames: _classes(frames, near),
                                    "doc_id long, n_shingles long, class binary, bands array<bigint>"), "shingle-classes")
    classes = (found.where("class IS NOT NULL").groupBy("class")
               .agg(F.min("doc_id").alias("first_doc"), F.first("bands").alias("bands")))
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "classes")
    members = classes.select("node", F.posexplode("bands").alias("number", "band"))
    shared = members.groupBy("band").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("head < last")
    members = stored(members.join(shared.select("band", "head"), "band"), "band-members")
    heads = members.groupBy("node").agg(F.collect_set(F.when(F.col("head") != F.col("node"), F.col("head"))).alias("heads"))
    wanted = classes.join(heads, "node").select("node", "heads", "class", F.col("first_doc").alias("doc_id"))
    sketches = stored(rows.join(wanted, rows.doc_id.eqNullSafe(wanted.doc_id)).select("node", "heads", "class", "text")
                      .mapInPandas(lambda frames: _sketches(frames, near),
                                   "node long, heads array<bigint>, signature binary, shingles binary, size long"), "sketches")
    links = _head_links(sketches, near)
    roots = connected_components(links)
    placed = members.join(roots, "node", "left").select("number", "band", "node", F.coalesce("root", "node").alias("root"))
    more = _links_apart(stored(placed, "band-components"), sketches, near)
    roots = connected_components(links.union(more))
    groups = classes.join(roots, "node", "left").select("class", "first_doc", F.coalesce("root", "node").alias("root"))
    smallest = groups.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return (found.join(groups.join(smallest, "root").select("class", "component_id"), "class", "left")
            .select("doc_id", "n_shingles", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))
