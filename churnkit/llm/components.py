"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it reaches: node, root (of links a, b; both long).

    Alternates large-star and small-star steps (Kiveris et al., 2014) until the edges are
    stars around the roots.  Each step joins edges to one minimum per node, so a node with
    very many links is aggregated before the shuffle and its edges are split by skew handling.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == mark:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct())
        mark = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        small = small.where("v <> m").select("v", "m").union(small.select("u", "m")).toDF("u", "v")
        edges = stored(small.distinct(), "edges")
