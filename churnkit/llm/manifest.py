"""Merkle manifest of a table: a digest of every row, one of the whole, and a proof that links them.

Rows are leaves, in one tree per group and ascending by key.  Every three neighbours become
their digest until one is left, and the groups' roots make the table's root in the same way.

A row's rank is read as digits to base three.  Blocks of ``3 ** LEVELS`` leaves are rolled up
by grouping the digits away one by one, which nests each node's children in it; the blocks'
roots are the leaves of the next round.  On the way back each block is handed the path above
it, and one nested transform lists the path of every leaf in it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.llm.storage import stored

LEVELS = 6
PATH = "array<struct<left: string, right: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values in order, each after its length in bytes; a null is a single ``-``."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along its path."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(step.left, below, step.right), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all digests on a path, from the leaf up and from left to right."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda step: F.concat(step.left, step.right))), 256)


def _joined(nodes: Column) -> Column:
    return F.concat_ws("", F.transform(nodes, lambda node: node.digest))


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the trees of a sorted partition, and the nodes of each."""
    part, run, rank, now = TaskContext.get().partitionId(), -1, 0, None
    for batch in batches:
        runs, ranks = [], []
        for tree in batch.column("tree").to_pylist():
            if run < 0 or tree != now:
                now, run, rank = tree, run + 1, 0
            runs.append(run)
            ranks.append(rank)
            rank += 1
        numbers = [pa.array([part] * len(runs), pa.int32()), pa.array(runs, pa.int64()), pa.array(ranks, pa.int64())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *numbers], [*batch.schema.names, "part", "run", "rank"])


def _ranked(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, key, node) with their rank in the tree, by key and then digest.

    Sorted by ranges, so that a large tree lies in many partitions.  One row for each partition
    passes through the driver: how much of its first tree lies before it.
    """
    order = ["tree", "key", "node.digest"]
    rows = nodes.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = T.StructType([*rows.schema.fields, *T.StructType.fromDDL("part int, run long, rank long").fields])
    rows = stored(rows.mapInArrow(_count_runs, schema), "ranks")
    place = F.struct("run", "rank")
    parts = rows.groupBy("part").agg(F.min_by(F.struct("tree"), place).alias("first"), F.max_by(F.struct("tree"), place).alias("last"),
                                     F.max(place).alias("end")).orderBy("part").collect()
    before, carried, last, n = [], 0, None, 0
    for part in parts:
        carried = n if part.first == last else 0
        before.append((part.part, 0, carried))
        last, n = part.last, part.end.rank + 1 + (carried if part.end.run == 0 else 0)
    before = rows.sparkSession.createDataFrame(before, "part int, run long, before long")
    rank = F.col("rank") + F.coalesce("before", F.lit(0))
    return rows.join(F.broadcast(before), ["part", "run"], "left").select("tree", rank.alias("rank"), "node")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, rank, node) rolled up to one node per block, each with its children in it."""
    size = 3**LEVELS
    rows = nodes.select("tree", F.expr(f"rank div {size}").alias("block"), (F.col("rank") % size).alias("number"), "node")
    rows = rows.repartition("tree", "block")  # serves all groupings below
    for _ in range(LEVELS):
        below = F.transform(F.sort_array(F.collect_list(F.struct((F.col("number") % 3).alias("digit"), "node"))), lambda x: x.node)
        rows = rows.groupBy("tree", "block", F.expr("number div 3").alias("number")).agg(below.alias("below"))
        lone = (F.col("block") == 0) & (F.col("number") == 0) & (F.size("below") == 1)  # nothing else in its tree
        digest = F.when(lone, F.col("below")[0].digest).otherwise(F.sha2(_joined(F.col("below")), 256))
        rows = rows.select("tree", "block", "number", F.struct(digest.alias("digest"), "below").alias("node"))
    return rows.select("tree", "block", "node")


def _paths(node: Column, above: Column, levels: int = LEVELS) -> Column:
    """All leaves below a node (of, path)."""
    if not levels:
        return F.array(F.struct(node.of.alias("of"), above.alias("path")))

    def child(below: Column, at: Column) -> Column:
        step = F.struct(_joined(F.slice(node.below, 1, at)).alias("left"),
                        _joined(F.slice(node.below, at + 2, 3)).alias("right"))
        lone = (F.size(node.below) == 1) & (below.digest == node.digest)
        return _paths(below, F.concat(F.when(lone, F.array().cast(PATH)).otherwise(F.array(step)), above), levels - 1)

    return F.flatten(F.transform(node.below, child))


def _proofs(nodes: DataFrame, grouped: bool) -> DataFrame:
    """For every node (tree, rank, node): what it is of, path, subroot and root."""
    blocks = stored(_blocks(nodes), "blocks")
    tops = blocks.select("tree", "block", F.struct("node.digest", F.struct("tree", "block", F.col("node.digest").alias("top")).alias("of")).alias("node"))
    if blocks.where("block > 0").limit(1).count():
        above = _proofs(tops.select("tree", F.col("block").alias("rank"), "node"), grouped)
    elif grouped:
        above = _proofs(_ranked(tops.select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "node")), grouped=False)
        above = above.withColumn("subroot", F.col("of.top"))
    else:
        above = tops.select("node.of", F.array().cast(PATH).alias("path"), F.lit(None).cast("string").alias("subroot"),
                            F.col("node.digest").alias("root"))
    # A block and the path above it meet by grouping, as two rows of one key.
    parts = blocks.select("tree", "block", "node").unionByName(
        above.select("of.tree", "of.block", F.struct("path", "subroot", "root").alias("above")), allowMissingColumns=True)
    whole = parts.groupBy("tree", "block").agg(*[F.first(part, ignorenulls=True).alias(part) for part in ("node", "above")])
    leaves = whole.select("above.subroot", "above.root", F.explode(_paths(F.col("node"), F.col("above.path"))).alias("leaf"))
    return leaves.select("leaf.of", "leaf.path", "subroot", "root")


def merkle_manifest(rows: DataFrame, leaf: Column, group: str, key: str, keep: Sequence[str]) -> DataFrame:
    """Per row: the columns in ``keep``, leaf, subroot (of its group), root and path.

    ``leaf`` is the digest of a row, such as ``row_digest`` gives.  Groups are ordered by their
    text, bytewise; a null group comes first and is one like any other, and so does a null key.
    Rows that share a key are ordered by digest, and equal rows are leaves of their own.  An
    empty table has no rows and no root.  ``path`` lists for each level the digests left and
    right of the node; ``folded_root`` leads along it from any leaf.
    """
    own = F.struct(leaf.alias("leaf"), F.struct(*keep).alias("kept"))
    nodes = rows.select(F.col(group).cast("string").alias("tree"), F.col(key).alias("key"),
                        F.struct(leaf.alias("digest"), own.alias("of")).alias("node"))
    return _proofs(_ranked(nodes), grouped=True).select("of.kept.*", "of.leaf", "subroot", "root", "path")
