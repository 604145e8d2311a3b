"""Near-duplicate documents by SimHash fingerprints and a hierarchical index in Gray order.

Two fingerprints that differ in at most d of 64 bits agree on at least three
of d + 3 parts, so fingerprints are compared only with those that share three
parts: about half of all bits, so that groups stay small at any number of
fingerprints. Inside such a group they are sorted by Gray rank, which puts similar
ones side by side, and a tree is built over them: a node keeps the bits that
all fingerprints below it share, without the bits its parent already holds.
A search adds up the differences on its way down and leaves a whole subtree
as soon as they exceed d. Each group reports only as many links as tie its
members together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edupulse.llm.components import connected_components
from edupulse.session import cut_lineage

BITS = 64
SHARED_PARTS = 3  # parts that compared fingerprints have in common
FANOUT = 8
GROUP_ROWS = 8192  # larger groups are compared in pairs of slices
BUFFER_ROWS = 1 << 16  # fingerprints indexed at once inside a task
FRONTIER = 1 << 21  # search steps held at once
HASHES = 1 << 16  # hashes of one text whose bits are counted at once


def _fingerprint(text: str | None, shingle_words: int) -> int:
    words = (text or "").encode().lower().split()  # on bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    count = len(words) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, count)
    rows = hashes.view(np.uint8).reshape(-1, 8)
    set_bits = sum(np.unpackbits(rows[i : i + HASHES], axis=1).sum(axis=0, dtype=np.int64) for i in range(0, count, HASHES))
    return int(np.packbits(2 * set_bits > count).view(np.int64)[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """64-bit SimHash of a text's word shingles; 0 for a text without words.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. A bit is set when it is set in over half of the shingles'
    XXH64 hashes (seed 42), repeated shingles counted each time.
    """

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return run(text)


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    rank = codes.copy()
    for step in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(step)
    return rank


class GrayTree:
    """Index over fingerprints of several groups; links are sought inside each group."""

    def __init__(self, codes: np.ndarray, groups: np.ndarray):
        self.order = np.lexsort((_gray_rank(codes), groups))
        self.codes, groups = codes[self.order], groups[self.order]
        #: Levels from the leaves up: shared bits, their mask, first child, end of children, last leaf.
        leaves = np.arange(len(codes))
        level = (self.codes, np.full(len(codes), ~np.uint64(0)), leaves, leaves, leaves)
        self.levels = [level]
        while True:
            first = np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1))
            place = np.arange(len(groups)) - np.repeat(first, np.diff(first, append=len(groups)))
            if len(groups) == len(first):
                break
            starts = np.flatnonzero(place % FANOUT == 0)
            ends = np.append(starts[1:], len(groups))
            values, masks, _, _, last = self.levels[-1]
            differing = np.bitwise_or.reduceat(values ^ np.repeat(values[starts], ends - starts), starts)
            mask = np.bitwise_and.reduceat(masks, starts) & ~differing
            self.levels[-1] = (values, masks & ~np.repeat(mask, ends - starts), *self.levels[-1][2:])
            self.levels.append((values[starts], mask, starts, ends, last[ends - 1]))
            groups = groups[starts]
        self.roots = np.repeat(np.arange(len(groups)), np.diff(np.append(self._first_leaf(), len(codes))))

    def _first_leaf(self) -> np.ndarray:
        first = np.arange(len(self.levels[-1][0]))
        for _, _, starts, _, _ in self.levels[:0:-1]:
            first = starts[first]
        return first

    def links(self, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of places in ``codes`` within ``max_bits``, a bounded number of searches at a time."""
        sizes = np.bincount(self.roots)[self.roots]
        parts = np.cumsum(sizes) // FRONTIER
        for part in np.split(np.arange(len(self.codes)), np.flatnonzero(np.diff(parts)) + 1):
            yield self._search(part, self.roots[part], max_bits)

    def _search(self, query: np.ndarray, node: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        differences = np.zeros(len(query), np.uint8)
        for depth in range(len(self.levels) - 1, -1, -1):
            values, masks, starts, ends, last = self.levels[depth]
            differences = differences + np.bitwise_count((self.codes[query] ^ values[node]) & masks[node])
            near = (differences <= max_bits) & (last[node] > query)  # each pair once
            query, node, differences = query[near], node[near], differences[near]
            if depth:
                children = ends[node] - starts[node]
                offset = np.arange(children.sum()) - np.repeat(np.cumsum(children) - children, children)
                node = np.repeat(starts[node], children) + offset
                query, differences = np.repeat(query, children), np.repeat(differences, children)
        return query, node


def _tie(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of a[i] and b[i] for every i; ``root`` names each place's set."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(root, above := root[root]):
            root = above
    return root


def _spanning_links(codes: np.ndarray, groups: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    tree = GrayTree(codes, groups)
    root = np.arange(len(codes))
    for a, b in tree.links(max_bits):
        root = _tie(root, a, b)
    tied = np.flatnonzero(root != np.arange(len(codes)))
    return tree.codes[tied], tree.codes[root[tied]]


def part_masks(max_bits: int) -> list[int]:
    """Masks of every choice of three among max_bits + 3 parts of a fingerprint, as signed numbers."""
    edges = [BITS * i // (max_bits + SHARED_PARTS) for i in range(max_bits + SHARED_PARTS + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    return [mask - (mask >> (BITS - 1) << BITS) for mask in map(sum, combinations(parts, SHARED_PARTS))]


def similar_fingerprints(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links that connect all fingerprints within ``max_bits`` bits of each other.

    Takes different fingerprints (one long column) and returns pairs a, b of
    similar ones; following the links reaches everything that all similar
    pairs together would reach. Each fingerprint is copied once for every
    choice of parts (20 for three bits), whatever their number. Should more
    than ``GROUP_ROWS`` different fingerprints share three parts, their group
    is cut into slices and every two slices are compared in a task of their own.
    """
    code = F.col(fingerprints.columns[0])
    chosen = [F.struct(F.lit(i).alias("choice"), code.bitwiseAND(F.lit(mask)).alias("shared"), code.alias("code")) for i, mask in enumerate(part_masks(max_bits))]
    rows = fingerprints.select(F.explode(F.array(*chosen)).alias("r")).select("r.*")
    slices = F.when(F.col("count") > GROUP_ROWS, F.ceil(F.col("count") * 2 / GROUP_ROWS))
    # Most fingerprints share their parts with no other and go no further.
    groups = rows.groupBy("choice", "shared").count().filter(F.col("count") > 1).select("choice", "shared", slices.alias("slices"))
    own = F.pmod(F.xxhash64("code"), F.col("slices"))
    cells = F.transform(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1), lambda s: s != own),
        lambda s: F.least(s, own) * F.col("slices") + F.greatest(s, own),
    )
    placed = rows.join(groups, ["choice", "shared"]).select(
        "choice", "shared", "code", F.explode(F.when(F.col("slices").isNull(), F.array(F.lit(0).cast("long"))).otherwise(cells)).alias("cell")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def ready(last: bool) -> Iterator[pa.RecordBatch]:
            choice, shared, cell, code = (np.concatenate(c) for c in zip(*held, strict=True))
            edges = np.flatnonzero((np.diff(choice) != 0) | (np.diff(shared) != 0) | (np.diff(cell) != 0)) + 1
            stop = len(code) if last else (int(edges[-1]) if len(edges) else 0)
            if stop:
                group = np.searchsorted(edges, np.arange(stop), side="right")
                pair = _spanning_links(code[:stop].view(np.uint64), group, max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in pair], ["a", "b"])
            held[:] = [(choice[stop:], shared[stop:], cell[stop:], code[stop:])]

        for batch in batches:
            held.append(tuple(batch.column(c).to_numpy(zero_copy_only=False) for c in ("choice", "shared", "cell", "code")))
            if sum(len(h[0]) for h in held) >= BUFFER_ROWS:
                yield from ready(last=False)
        if held:
            yield from ready(last=True)

    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = placed.repartition(tasks, "choice", "shared", "cell").sortWithinPartitions("choice", "shared", "cell")
    return grouped.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: doc_id, fingerprint (16 hexadecimal
    digits) and component_id, the smallest doc_id of the group. Texts without
    words, null among them, have fingerprint zero and are linked like any
    other. Rows without doc_id belong to their group but never name it.
    Other columns are ignored whatever their names.
    """
    marked = cut_lineage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), fingerprint("text", shingle_words).alias("code")))
    codes = marked.groupBy("code").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(similar_fingerprints(codes.select("code"), max_bits))
    rooted = cut_lineage(
        codes.join(linked, codes["code"] == linked["node"], "left").select("code", "first_id", F.coalesce("component", "code").alias("root"))
    )
    # Written out, they are shuffled anew for the join, and a very large group can be split there.
    names = cut_lineage(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    named = rooted.join(names, "root").select("code", "component_id")
    return marked.join(named, "code").select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
