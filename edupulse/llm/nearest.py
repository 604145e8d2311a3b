"""Approximate nearest neighbours with a permutation index.

Every vector is represented by its nearest pivots in order. Inverted files
hold, for each pivot, how early it stands in each vector's list. Vectors that
see the pivots in a similar order lie close together, so a query reads the
files of its own pivots, ranks the vectors by the footrule distance between
the two orders, and compares only the best of them exactly.

Equal vectors see the pivots in the same order, so the index could not choose
among them. Each different vector is therefore indexed once, with the smallest
ids that have it; no answer needs more of them than it has places, and one for
the query itself.

The query set meets all vectors in blocks: each task indexes one block of
vectors and answers one block of queries, and the best answers of all blocks
are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edupulse.session import cut_lineage

PIVOTS, LISTED = 128, 64  # reference vectors, and how many of them each vector lists
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 2048
RERANKED, LEAST_RERANKED = 0.08, 256  # compared exactly, per block: a share of its vectors, and at least so many


def _unit_rows(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows of length one, in double precision."""
    rows = column.combine_chunks()
    found = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    found /= np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def pivot_weights(vectors: np.ndarray, pivots: np.ndarray, listed: int) -> np.ndarray:
    """Inverted files: a row per pivot with, for each vector, ``listed`` less the pivot's place in its list.

    A pivot outside a vector's list has weight 0. The footrule distance of
    two lists is listed * (listed + 1) less twice the sum of the smaller weights.
    """
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :listed]
    weights = np.zeros((len(vectors), len(pivots)), np.uint8)
    np.put_along_axis(weights, order, np.arange(order.shape[1], 0, -1, dtype=np.uint8)[None], axis=1)
    return np.ascontiguousarray(weights.T)


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, holders: list[np.ndarray], vectors: np.ndarray, pivots: np.ndarray, k: int, share: float = RERANKED) -> list[np.ndarray]:
    """For each query the ids of its best ``k`` and their cosines, as two flat arrays with a third of query places.

    ``vectors`` differ from each other; ``holders`` has the smallest ``k`` + 1
    ids of each, in order.
    """
    files, asked = pivot_weights(vectors, pivots, LISTED), pivot_weights(queries, pivots, LISTED).T
    most = max(LEAST_RERANKED, int(share * len(vectors)))
    first_ids = np.array([ids[0] for ids in holders])
    found = []
    for place, (own, weights) in enumerate(zip(query_ids, asked, strict=True)):
        listed = np.flatnonzero(weights)
        closeness = np.minimum(files[listed], weights[listed, None]).sum(axis=0, dtype=np.uint16)
        best = np.argpartition(-closeness.astype(np.int32), most)[: most + 1] if most < len(vectors) else np.arange(len(vectors))
        cosines = np.einsum("ij,j->i", vectors[best], queries[place])
        nearest = np.lexsort((first_ids[best], -cosines))[: k + 1]  # one of them may be held by the query alone
        held = [holders[i] for i in best[nearest]]
        ids, cosines = np.concatenate(held), np.repeat(cosines[nearest], [len(h) for h in held])
        ids, cosines = ids[ids != own], cosines[ids != own]
        chosen = np.lexsort((ids, -cosines))[:k]
        found.append((np.full(len(chosen), place), ids[chosen], cosines[chosen]))
    return [np.concatenate(c) for c in zip(*found, strict=True)]


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 5, vector: str = "embedding", share: float = RERANKED) -> DataFrame:
    """The ``k`` vectors of largest cosine found for each query, nearest first.

    ``is_query`` is a condition on vec_id; every other row is a candidate.
    ``share`` of each block's vectors, those with the closest lists of pivots,
    are compared exactly; 1 compares all, which finds every true neighbour.
    Returns query_id, rank (from 1), vec_id and score (cosine in double
    precision), ties by smaller vec_id, and fewer than ``k`` rows where there
    are fewer candidates. Rows with a null id take no part, nor do vectors
    that are null, zero, hold a null or non-finite number, or do not have the
    most frequent length (of equally frequent ones the smallest); rows that
    repeat an id are the same vector. Pivots are the ``PIVOTS`` different vectors with the
    smallest hash of their first id.
    """
    spark = vectors.sparkSession
    number = F.col("vector")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    usable = usable.filter(F.col("vec_id").isNotNull() & number.isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    first = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = first.width if first else 1
    usable = usable.filter(F.size("vector") == width).dropDuplicates(["vec_id"])
    # The limit also holds before the shuffle, so a vector of very many rows is no burden for one task.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    smallest = usable.withColumn("place", place).filter(F.col("place") <= k + 1)
    different = smallest.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    different = cut_lineage(different.withColumn("vec_id", F.col("ids")[0]))
    pivots = np.array([r.vector for r in different.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()]).reshape(-1, width)
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
    queries = usable.filter(is_query)
    vector_blocks = max(1, -(-different.count() // BLOCK_VECTORS))
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Give each row its block and a copy for every block of the other side."""
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("long").alias(own)
        return rows.select(*rows.columns, block, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        if not asked.num_rows or not held.num_rows:
            return schema.empty_table()
        asked, held = asked.sort_by("vec_id"), held.sort_by("vec_id")
        query_ids, holders = asked["vec_id"].to_numpy(), list(held["ids"].to_numpy())
        place, ids, cosines = nearest_in_block(query_ids, _unit_rows(asked["vector"]), holders, _unit_rows(held["vector"]), pivots, k, share)
        return pa.table([query_ids[place], ids, cosines], schema=schema)

    cell = ["query_block", "vector_block"]
    left = dealt(queries.select("vec_id", "vector"), "query_block", query_blocks, "vector_block", vector_blocks).groupBy(*cell)
    right = dealt(different, "vector_block", vector_blocks, "query_block", query_blocks).groupBy(*cell)
    found = cut_lineage(left.cogroup(right).applyInArrow(answer, "query_id long, vec_id long, score double"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
