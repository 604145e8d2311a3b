"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupulse.llm.batches import shared_folder
from edupulse.session import cut_lineage


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """Written out, so that the join with the links shuffles both sides and can split a node with very many links."""
    return cut_lineage(links.groupBy("a").agg(F.min("b").alias("low")))


def _contract(links: DataFrame) -> DataFrame:
    """One round over links with a > b: every node's neighbours are tied to its lowest neighbour."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = _lowest_neighbour(both).select("a", F.least("a", "low").alias("low"))
    larger = cut_lineage(both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
    lowest = _lowest_neighbour(larger)
    smaller = larger.join(lowest, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return smaller.union(lowest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two columns of one orderable type; direction, repeats, rows
    with a null and links of a node to itself do not matter. Returns node and
    component for every node with a link to another. Each round at least
    shortens the longest path, and only two totals per round reach the driver.
    Rounds build on stored results, so the session needs a checkpoint folder.
    """
    shared_folder(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    current = cut_lineage(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    seen = None
    while True:
        totals = tuple(current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if totals == seen or not totals[0]:
            break
        seen, current = totals, cut_lineage(_contract(current))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
