"""Exact search for the vectors with the highest inner products, by two cover trees at once.

Queries and data are indexed alike.  A bounded sample gives the coarse nodes of the tree;
every vector goes to the nearest, and rows of near nodes share a chunk.  Each task then grows
the trees of one chunk of data and one group of queries, and visits pairs of their nodes.  By
their centres and covering radii, no score of a pair can exceed::

    centre . centre + radius * |centre| + radius * |centre| + radius * radius

A pair is left out if that is below the worst k-th score in its group of queries.  Scores
against the sample give the first such bounds, which also spare queries whole chunks.  The
sample only guides the search: results are exact whatever it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.storage import stored

SAMPLE = 4096
FAN, LEAF, DEPTH = 16, 512, 12  # children of a node, rows of a leaf, levels of a tree
GROUP_BYTES = 64 << 20  # vectors of a chunk, and of a group of queries
FEWEST = 4096  # rows worth a task of their own
HITS = "query_id long, vec_id long, score long"


@dataclass
class Node:
    """Rows of a matrix within ``radius`` of ``centre``."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    below: list[Node] = field(default_factory=list)

    def __post_init__(self):
        self.norm = float(np.linalg.norm(self.centre))

    def leaves(self) -> Iterator[Node]:
        if not self.below:
            yield self
        for node in self.below:
            yield from node.leaves()


def cover_tree(points: np.ndarray, leaf: int = LEAF, equal: int | None = None) -> Node:
    """A tree whose nodes halve their radius with at most ``FAN`` centres, each far from the others.

    ``equal``: how many of a node's equal points are kept, the first ones.
    """
    def distance(rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
        return np.linalg.norm(points[rows] - centre, axis=1)

    def grow(rows: np.ndarray, centre: np.ndarray, depth: int) -> Node:
        near = distance(rows, centre)
        radius = float(near.max()) * (1 + 1e-6)
        if radius == 0 and equal is not None:
            rows = rows[:equal]
        node = Node(centre, radius, rows)
        if len(rows) <= leaf:
            return node
        if radius == 0 or depth == DEPTH:
            node.below = [Node(centre, radius, rows[at : at + leaf]) for at in range(0, len(rows), leaf)]
            return node
        owner, centres = np.zeros(len(rows), dtype=int), [centre]
        while len(centres) < FAN and near.max() > radius / 2:
            centres.append(points[rows[near.argmax()]])
            to_new = distance(rows, centres[-1])
            owner[to_new < near] = len(centres) - 1
            near = np.minimum(near, to_new)
        own = [(rows[owner == k], at) for k, at in enumerate(centres)]
        node.below = [grow(some, at, depth + 1) for some, at in own if len(some)]
        return node

    return grow(np.arange(len(points)), points.mean(axis=0), 0)


def _bound(one: Node, other: Node) -> float:
    return float(one.centre @ other.centre) + one.radius * other.norm + other.radius * one.norm + one.radius * other.radius + 1


class BestScores:
    """The k best (score, id) of each query, ties to the smaller id; ``worst`` is what a new one has to reach."""

    def __init__(self, n: int, k: int, worst: np.ndarray):
        self.scores, self.ids = np.full((n, k), -np.inf), np.zeros((n, k), dtype=np.int64)
        self.k, self.worst = k, worst

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        known = np.unique(queries)
        queries = np.concatenate([queries, np.repeat(known, self.k)])
        scores = np.concatenate([scores, self.scores[known].ravel()])
        ids = np.concatenate([ids, self.ids[known].ravel()])
        order = np.lexsort((ids, -scores, queries))
        starts = np.searchsorted(queries[order], known)
        best = order[starts[:, None] + np.arange(self.k)]
        self.scores[known], self.ids[known] = scores[best], ids[best]
        self.worst[known] = np.maximum(self.worst[known], self.scores[known, -1])


def dual_search(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int, worst: np.ndarray) -> BestScores:
    """Visit pairs of nodes of both trees, those with the highest bounds first."""
    order = np.argsort(ids, kind="stable")
    data, ids = data[order], ids[order]
    best = BestScores(len(queries), k, worst)

    def visit(asked: Node, held: Node) -> None:
        if _bound(asked, held) < best.worst[asked.rows].min():
            return
        if held.below and (not asked.below or held.radius >= asked.radius):
            for node in sorted(held.below, key=lambda node: -_bound(asked, node)):
                visit(asked, node)
        elif asked.below:
            for node in asked.below:
                visit(node, held)
        else:
            scores = queries[asked.rows] @ data[held.rows].T
            at, to = np.nonzero(scores >= best.worst[asked.rows][:, None])
            other = query_ids[asked.rows[at]] != ids[held.rows[to]]
            at, to = at[other], to[other]
            if len(at):
                best.add(asked.rows[at], scores[at, to].astype(float), ids[held.rows[to]])

    visit(cover_tree(queries, leaf=LEAF // 8), cover_tree(data, equal=k + 1))  # one of the equal ones may be the query itself
    return best


def _exact(vectors: np.ndarray) -> np.ndarray:
    """In single precision if no sum of products can exceed what that holds exactly."""
    largest = np.einsum("ij,ij->i", vectors, vectors).max(initial=0)
    return vectors.astype(np.float32) if largest < 1 << 23 else vectors


def top_inner_products(vectors: DataFrame, query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                       scale: float = 256.0) -> DataFrame:
    """The ``k`` best rows for each query row: query_id, rank (from 1), vec_id, score.

    Components become ``floor(scale * x)``, and a score is the inner product of two such
    vectors, exact up to 2^53.  ``query`` tells the query rows; every row with another id is a
    candidate.  Ties go to the smaller id.  Rows with a null id, a null vector or a component
    that is null or not finite take no part; shorter vectors end in zeros.  With fewer than
    ``k`` candidates a query has fewer rows, and an empty table gives none.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    size = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    n, dims, largest = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(size)).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    kind = "<i2" if scale * (largest or 0) < 32_000 else "<f8"

    def whole(found: pd.Series) -> np.ndarray:
        out = np.zeros((len(found), dims))
        for at, vector in enumerate(found):
            out[at, : len(vector)] = vector
        return np.floor(scale * out)

    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    known, known_ids = whole(sample.vector), sample.vec_id.to_numpy()
    centres = np.array([node.centre for node in cover_tree(known, leaf=64).leaves()])

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 2000):
                some = frame[at : at + 2000]
                own = whole(some.vector)
                leaf = (own @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
                worst = np.full(len(own), -np.inf)
                asks = np.flatnonzero(some.asks)
                if len(known) > k:
                    scores = np.where(some.vec_id.to_numpy()[asks, None] == known_ids, -np.inf, own[asks] @ known.T)
                    worst[asks] = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
                yield pd.DataFrame({"vec_id": some.vec_id, "asks": some.asks, "leaf": leaf, "worst": worst,
                                    "radius": np.linalg.norm(own - centres[leaf], axis=1) * (1 + 1e-6),
                                    "vector": [v.tobytes() for v in own.astype(kind)]})

    placed = stored(rows.mapInPandas(place, "vec_id long, asks boolean, leaf int, worst double, radius double, vector binary"), "vectors")
    leaves = placed.groupBy("leaf").agg(
        F.count("*").alias("n"), F.max("radius").alias("radius"), F.count_if("asks").alias("n_asks"),
        F.min(F.when(F.col("asks"), F.col("worst"))).alias("worst")).orderBy("leaf").toPandas()

    # Rows lie in order of their leaf and, within it, of a hash; chunks and groups are equal parts of that order.
    most = GROUP_BYTES // (dims * np.dtype(kind).itemsize or 1)
    chunk = min(most, max(FEWEST, n // (2 * spark.sparkContext.defaultParallelism)))
    first = (leaves.n.cumsum() - leaves.n).to_numpy()
    last = first + leaves.n.to_numpy() - 1
    asks_first = (leaves.n_asks.cumsum() - leaves.n_asks).to_numpy()
    groups = int(leaves.n_asks.sum()) // most + 1
    nodes = [Node(centres[leaf], radius, np.array([])) for leaf, radius in zip(leaves.leaf, leaves.radius, strict=True)]
    plan = []
    for at, (asked, leaf) in enumerate(zip(nodes, leaves.itertuples(), strict=True)):
        near = [held for held, node in enumerate(nodes) if leaf.n_asks and _bound(asked, node) >= leaf.worst]
        chunks = sorted({c for held in near for c in range(int(first[held] // chunk), int(last[held] // chunk) + 1)})
        plan.append((int(leaf.leaf), int(first[at]), int(leaf.n), int(asks_first[at]), int(leaf.n_asks), chunks))
    plan = spark.createDataFrame(plan, "leaf int, first long, n long, asks_first long, n_asks long, chunks array<int>")

    share = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(1 << 30)) / (1 << 30)
    placed = placed.join(F.broadcast(plan), "leaf")  # a row for each coarse node, SAMPLE at most
    data = placed.select(F.floor((F.col("first") + F.floor(F.col("n") * share)) / chunk).cast("int").alias("chunk"),
                         F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "vec_id", "vector")
    asked = placed.where("asks").select(
        F.explode("chunks").alias("chunk"), F.floor((F.col("asks_first") + F.floor(F.col("n_asks") * share)) / most).cast("int").alias("group"),
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), "worst")

    def search(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(held) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        one, other = (np.frombuffer(b"".join(side), kind).reshape(len(side), dims).astype(float) for side in (asked["query"], held.vector))
        ids = asked.query_id.to_numpy()
        best = dual_search(_exact(one), ids, _exact(other), held.vec_id.to_numpy(), k, asked.worst.to_numpy(copy=True))
        at, place = np.nonzero(best.scores > -np.inf)
        return pd.DataFrame({"query_id": ids[at], "vec_id": best.ids[at, place], "score": best.scores[at, place].astype(np.int64)})

    hits = data.groupBy("chunk", "group").cogroup(asked.groupBy("chunk", "group")).applyInPandas(search, HITS)
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("lost"), "vec_id"))), 1, k)  # k per chunk at most
    return hits.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.lost")).alias("score"))
