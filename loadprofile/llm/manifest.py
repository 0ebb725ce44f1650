"""A manifest that proves which rows a dataset holds: Merkle trees over the digests of its rows.

Rows are the leaves of one tree per group, in order; two neighbours at a time become a node, whose hash is that of theirs.  The
groups' roots are the leaves of one more tree.  A row's proof is the hashes beside its way up, with which anyone who has
the row can work out the root.

A leaf's rank is written in binary digits.  Nodes are dealt out in blocks of 256 in a row; within a block, grouping by all
digits but the last joins neighbours, and each parent keeps its children as a nested array.  One digit after the other is
grouped away without any further shuffle.  The blocks' own nodes are rolled up the same way, until one is left.  On the way
back, a block's nested arrays are taken apart, and each node comes out with the hashes beside its way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadprofile.llm.common import saved

DIGITS = 8  # binary digits of the rank within a block
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
STEP = "struct<before:string,after:string>"


def joined_hash(*parts: Column) -> Column:
    """Hexadecimal SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def row_hash(columns=COLUMNS) -> Column:
    """Digest of a row: each value after its length in bytes and a colon, and a dash for NULL."""
    texts = [F.col(c).cast("string") for c in columns]
    return joined_hash(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _ranked(leaves: DataFrame) -> DataFrame:
    """Leaves with their ``rank`` in the tree by ``id``, from 0, and the number of levels above them (``left``)."""
    runs = saved(leaves.repartitionByRange("tree", "id", "hash").withColumn("run", F.spark_partition_id()), "leaves")
    sizes = runs.groupBy("tree", "run").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = F.sum("n").over(whole.orderBy("run").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("tree", "run", F.coalesce(before, F.lit(0)).alias("start"), F.sum("n").over(whole).alias("size"))
    within = F.row_number().over(Window.partitionBy("tree", "run").orderBy("id", "hash")) - 1
    return runs.withColumn("within", within).join(starts, ["tree", "run"]).select(
        "tree", (F.col("start") + F.col("within")).alias("rank"),
        F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0).alias("left"), "hash", F.col("id").alias("item"))


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """(tree, block, left, node): the blocks of nodes, each as one node with all others nested in it."""
    digits = [F.shiftright("rank", d).bitwiseAND(F.lit(1)).alias(f"digit{d}") for d in range(DIGITS)]
    rows = nodes.select("tree", F.shiftright("rank", DIGITS).alias("block"), "left", *digits, F.struct("hash", "item").alias("node"))
    rows = rows.repartition("tree", "block")
    for d in range(DIGITS):
        children = F.array_sort(F.collect_list(F.struct(F.col(f"digit{d}").alias("digit"), "node")))
        rows = rows.groupBy("tree", "block", "left", *[f"digit{e}" for e in range(d + 1, DIGITS)]).agg(children.alias("children"))
        # Above the top of a tree smaller than a block there is one node only, which stays as it is.
        own = F.when(F.col("left") > d, F.sha2(F.array_join(F.transform("children", lambda c: c["node"]["hash"]), ""), 256))
        rows = rows.withColumn("node", F.struct(F.coalesce(own, F.col("children")[0]["node"]["hash"]).alias("hash"), "children")).drop("children")
    return rows


def _taken_apart(node: Column, level: int, rank: Column, steps: list[Column]) -> Column:
    """An array of the nodes ``level`` levels below: rank, item, and the hashes beside the way up, lowest first."""
    if not level:
        steps = F.slice(F.array(*steps), F.lit(1), F.least(F.col("left"), F.lit(DIGITS)))
        return F.array(F.struct(rank.alias("rank"), node["item"].alias("item"), node["hash"].alias("hash"), F.concat(steps, F.col("above")).alias("path")))
    children = node["children"]

    def child(c: Column) -> Column:
        step = F.struct(F.when(c["digit"] == 1, children[0]["node"]["hash"]).otherwise("").alias("before"),
                        F.when(c["digit"] == 0, F.coalesce(F.get(children, F.lit(1))["node"]["hash"], F.lit(""))).otherwise("").alias("after"))
        return _taken_apart(c["node"], level - 1, 2 * rank + c["digit"], [step, *steps])
    return F.flatten(F.transform(children, child))


def tree_paths(leaves: DataFrame) -> DataFrame:
    """(tree, top, id, hash, path) of every leaf: its tree's root, and the hashes beside its way there.

    ``leaves`` has ``tree``, ``id`` (its order in the tree) and ``hash``, none of them NULL.  Each element of ``path`` holds the hashes
    before and after the node of that level; both are empty for the last of an odd number of nodes.
    """
    nodes, tiers = _ranked(leaves), []
    while True:
        tiers.append(saved(_rolled_up(nodes), "tree-blocks"))
        nodes = tiers[-1].select("tree", F.col("block").alias("rank"), F.greatest(F.col("left") - DIGITS, F.lit(0)).alias("left"), "node.hash", F.col("block").alias("item"))
        if nodes.where("left > 0").isEmpty():
            break
    down = nodes.select("tree", F.col("rank").alias("block"), F.col("hash").alias("top"), F.array().cast(f"array<{STEP}>").alias("above"))
    for tier in reversed(tiers):
        nodes = tier.join(down, ["tree", "block"]).select(
            "tree", "top", F.explode(_taken_apart(F.col("node"), DIGITS, F.col("block"), [])).alias("leaf"))
        down = nodes.select("tree", F.col("leaf.rank").alias("block"), "top", F.col("leaf.path").alias("above"))
    return nodes.select("tree", "top", F.col("leaf.item").alias("id"), "leaf.hash", "leaf.path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's hash and its path lead to."""
    return F.aggregate(path, leaf, lambda own, step: joined_hash(step["before"], own, step["after"]))


def path_hash(path: Column) -> Column:
    """Digest of the hashes along a path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def with_proofs(docs: DataFrame, group: str = "lang", columns=COLUMNS) -> DataFrame:
    """(doc_id, leaf, subroot, root, path) of every row: its digest, the roots of its group and of all, and the proof.

    Groups are in the order of their names as bytes, NULL first.  ``docs`` has ``doc_id`` (unique, not NULL), which orders
    the rows of a group, and ``columns``, which the digests cover; other columns don't matter.
    """
    # Marked, so that the NULL group comes before an empty name.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = saved(docs.select(tree.alias("tree"), F.col("doc_id").alias("id"), row_hash(columns).alias("hash")), "row-hashes")
    rows = saved(tree_paths(leaves), "group-paths")
    tops = rows.select("tree", "top").distinct().select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("top").alias("hash"))
    groups = tree_paths(tops).select(F.col("id").alias("tree"), F.col("top").alias("root"), F.col("path").alias("rest"))
    return rows.join(groups, "tree").select(
        F.col("id").alias("doc_id"), F.col("hash").alias("leaf"), F.col("top").alias("subroot"), "root", F.concat("path", "rest").alias("path"))


def verified(docs: DataFrame, proofs: DataFrame, columns=COLUMNS) -> DataFrame:
    """``proofs`` with ``folded_root``, which the rows of ``docs`` as they are now lead to, and whether it equals the root."""
    now = docs.select("doc_id", row_hash(columns).alias("found"))
    return proofs.join(now, "doc_id").withColumn("folded_root", folded(F.col("found"), F.col("path"))).drop("found").withColumn(
        "verified", F.col("folded_root") == F.col("root"))
