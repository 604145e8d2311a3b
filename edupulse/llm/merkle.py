"""Merkle manifest of a dataset: one root for all rows, and a proof for each row.

Rows are leaves of one tree per group (say, per source), and the roots of
these trees are the leaves of a last tree. A leaf's rank, written in digits of
base ``fanout``, is its way through the tree. The digits are grouped away one
after the other, lowest first, and each step nests its nodes as children of
the next; this ends at blocks of a bounded number of leaves. The roots of the
blocks are leaves again, and so on until a tree fits into one block. Proofs
are then unfolded from the nested nodes: every child knows its siblings, so no
node is looked up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edupulse.session import cut_lineage

FANOUT = 16
BLOCK_LEVELS = 3  # levels nested in one row: at most FANOUT ** BLOCK_LEVELS leaves
PATH = "array<struct<before string, after string>>"
_PLACE_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in the low 33 bits


def leaf_hash(*fields: Column | str) -> Column:
    """SHA-256 of the fields, each with its length in UTF-8 bytes before it; a null is a dash."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    marked = [F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and its siblings lead to; any other than the dataset's root disproves the leaf."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def _ranked(leaves: DataFrame) -> DataFrame:
    """Number the leaves of each tree in the order of ``key``, then ``hash``; adds rank and the tree's size."""
    tasks = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["tree", "key", "hash"]
    placed = leaves.repartitionByRange(tasks, *order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = cut_lineage(placed.withColumn("part", F.shiftright("place", _PLACE_BITS)))
    # One row per range and tree: where the range starts within the tree.
    parts = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
    of_tree = Window.partitionBy("tree")
    before = F.sum("rows").over(of_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(of_tree).alias("size"))
    same = F.col("l.tree").eqNullSafe(F.col("p.tree")) & (F.col("l.part") == F.col("p.part"))
    joined = placed.alias("l").join(parts.alias("p"), same)
    return joined.select("l.tree", (F.col("place") + F.col("shift")).alias("rank"), "size", "hash", "item")


def _nested(leaves: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Blocks of ``fanout ** levels`` leaves, each with its root and the nodes below nested in ``children``."""
    digits = [F.expr(f"rank div {fanout**k} % {fanout}").alias(f"digit{k}") for k in range(levels)]
    nodes = leaves.select("tree", "size", F.expr(f"rank div {fanout**levels}").alias("block"), *digits, "hash", "item")
    nodes, below = nodes.repartition("tree", "block"), "item"
    for k in range(levels):
        outer = ["tree", "size", "block", *(f"digit{j}" for j in range(k + 1, levels))]
        run = F.sort_array(F.collect_list(F.struct(f"digit{k}", "hash", below)))
        nodes = nodes.groupBy(*outer).agg(run.alias("children"))
        hashes = F.col("children.hash")
        # A tree that has come down to one node keeps it as it is.
        joined = F.when(F.col("size") > fanout**k, F.sha2(F.array_join(hashes, ""), 256)).otherwise(hashes[0])
        nodes, below = nodes.withColumn("hash", joined), "children"
    return nodes


def _unfolded(blocks: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Every leaf of the blocks with its proof: the siblings at each level, lowest first."""
    known = ["tree", "size", "subroot", "root"]
    for k in reversed(range(levels)):
        runs = blocks.select(*known, "proof", F.col("children.hash").alias("run"), F.posexplode("children").alias("place", "node"))
        before = F.array_join(F.slice("run", F.lit(1), F.col("place")), "")
        after = F.array_join(F.slice("run", F.col("place") + 2, F.lit(fanout)), "")
        longer = F.concat(F.array(F.struct(before.alias("before"), after.alias("after"))), "proof")
        proof = F.when(F.col("size") > fanout**k, longer).otherwise(F.col("proof"))
        blocks = runs.select(*known, proof.alias("proof"), "node.hash", "node.children" if k else "node.item")
    return blocks.drop("size")


def _proofs(leaves: DataFrame, fanout: int, levels: int, beyond: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Proofs of ranked leaves; ``beyond`` says how the roots of the trees are proven further up."""
    blocks = cut_lineage(_nested(leaves, fanout, levels))
    if not blocks.filter(F.col("size") > fanout**levels).isEmpty():
        size = F.ceil(F.col("size") / fanout**levels)
        roots = blocks.select("tree", F.col("block").alias("rank"), size.alias("size"), "hash", F.col("block").alias("item"))
        above = _proofs(roots, fanout, levels, beyond).withColumnRenamed("item", "block")
    elif beyond:
        above = beyond(blocks.select("tree", "hash")).withColumn("block", F.lit(0).cast("long"))
    else:
        return _unfolded(blocks.select("*", F.array().cast(PATH).alias("proof"), F.col("hash").alias("root"), F.col("hash").alias("subroot")), fanout, levels)
    # A block and what lies above it meet in one group.
    given, wanted = ["size", "children"], ["subroot", "root", "proof"]
    both = blocks.select("tree", "block", *given).unionByName(above.select("tree", "block", *wanted), allowMissingColumns=True)
    return _unfolded(both.groupBy("tree", "block").agg(*(F.first(c, ignorenulls=True).alias(c) for c in given + wanted)), fanout, levels)


def merkle_proofs(
    rows: DataFrame, leaf: Column, group: str = "source", key: str = "doc_id", keep: list[Column | str] | None = None,
    fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """Root of all rows and a proof for each.

    Within a group, leaves stand in the order of ``key``, a null first, and
    rows with equal keys in the order of their hashes. While several nodes are
    left, every ``fanout`` consecutive ones become the SHA-256 of their hashes
    put together; what remains is the group's subroot. Subroots, in the order
    of their groups with null first, lead to the root in the same way. A group
    of one row has its leaf as subroot.

    Returns the columns ``keep`` (default: ``key``) and leaf, subroot, root and
    proof: per level from the leaf to the root, the siblings before and after.
    Repeated rows are leaves of their own. No rows give no rows.
    """
    item = F.struct(*(keep or [key]))
    leaves = cut_lineage(rows.select(F.col(group).alias("tree"), F.col(key).alias("key"), leaf.alias("hash"), item.alias("item")))

    def of_groups(subroots: DataFrame) -> DataFrame:
        groups = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "hash", F.struct("tree").alias("item"))
        proven = _proofs(_ranked(cut_lineage(groups)), fanout, block_levels)
        return proven.select("item.tree", F.col("hash").alias("subroot"), "root", "proof")

    proven = _proofs(_ranked(leaves), fanout, block_levels, of_groups)
    return proven.select("item.*", F.col("hash").alias("leaf"), "subroot", "root", "proof")
