"""Merkle manifests against a plain recursion, on rows made up for the tests."""

from collections import defaultdict
from hashlib import sha256

from churnkit.llm.manifest import folded_root, merkle_manifest, path_digest, row_digest
from pyspark.sql import functions as F

COLUMNS = "key long, kind string, text string, path int"


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves):
    """The root, and for each leaf the digests beside its path."""
    nodes, beside = [(leaf, [k]) for k, leaf in enumerate(leaves)], [""] * len(leaves)
    while len(nodes) > 1:
        runs = [nodes[k : k + 3] for k in range(0, len(nodes), 3)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for leaf in below:
                    beside[leaf] += "".join(d for j, (d, _) in enumerate(run) if j != k)
        nodes = [(digest("".join(d for d, _ in run)), [leaf for _, below in run for leaf in below]) for run in runs]
    return nodes[0][0], beside


def plain_manifest(rows):
    groups = defaultdict(list)
    for key, kind, text, _ in rows:
        groups[kind].append((key is not None, key or 0, plain_leaf(key, text)))
    order = sorted(groups, key=lambda kind: (kind is not None, (kind or "").encode()))
    trees = [plain_tree([leaf for *_, leaf in sorted(groups[kind])]) for kind in order]
    root, above = plain_tree([subroot for subroot, _ in trees])
    return sorted((leaf, subroot, root, digest(own + high)) for kind, (subroot, beside), high in zip(order, trees, above, strict=True)
                  for (*_, leaf), own in zip(sorted(groups[kind]), beside, strict=True))


def test_manifest_equals_a_plain_recursion(spark):
    sizes = {"hot": 2200, None: 1, "": 4, "é": 729, "z": 730, "Z": 28} | {f"site {k}": k for k in range(1, 12)}
    rows = [(k * 7 % n, kind, f"{k} é\n" if k % 3 else None, k) for kind, n in sizes.items() for k in range(n)]
    rows += [(None, "z", "", 0), (3, "Z", "again", 1), (3, "Z", "again", 1)]
    frame = spark.createDataFrame(rows, COLUMNS).repartition(7)
    leaf = row_digest(F.col("key"), F.col("text"))
    found = merkle_manifest(frame.withColumn("other", row_digest(F.col("key"), F.translate("text", "\n", ""))), leaf,
                            "kind", "key", keep=("text", "other")).checkpoint()
    got = found.select("leaf", "subroot", "root", path_digest(F.col("path")))
    assert sorted(map(tuple, got.collect())) == plain_manifest(rows)
    assert found.where(folded_root(F.col("leaf"), F.col("path")) != F.col("root")).count() == 0
    changed = F.coalesce(F.col("text").contains("\n"), F.lit(False))
    assert found.where((folded_root(F.col("other"), F.col("path")) != F.col("root")) != changed).count() == 0


def test_small_tables(spark):
    leaf = row_digest(F.col("key"), F.col("text"))
    assert merkle_manifest(spark.createDataFrame([], COLUMNS), leaf, "kind", "key", ["text"]).count() == 0
    one = merkle_manifest(spark.createDataFrame([(None, None, None, 1)], COLUMNS), leaf, "kind", "key", ["text"]).first()
    assert one.leaf == one.subroot == one.root == digest("--") and one.path == []
