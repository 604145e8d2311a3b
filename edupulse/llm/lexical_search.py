"""Ranked lexical search: the best documents for each of a set of texts.

Every term has an impact list: its documents by falling impact on a score. A
search reads the lists of its terms side by side. For each document met it
looks up the impacts in all other lists directly, and marks the places where
it found them. The best position of a list is the end of its unbroken run of
marked places; since direct accesses mark places too, it lies deeper than the
last place read. No document still unseen can score more than the impacts
right after the best positions add up to. The search stops once that is
strictly below the k-th best score, so equal scores are never missed.

Documents stay where they are read: each task builds the lists of its own
documents and answers all searches on them, and only its best answers move.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edupulse.functions.positions import with_running_totals
from edupulse.llm.batches import text_slices
from edupulse.session import cut_lineage

BLOCK_BYTES = 4 << 20  # search texts sent to all tasks at once
LIST_ENTRIES = 1 << 22  # entries of the impact lists held by a task
SALTS = 256  # the best answers are first picked in so many parts per search
#: ASCII letters in lower case; every other ASCII character but digits is a gap between terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms_of(text: str) -> list[bytes]:
    """Runs of ASCII letters, digits and any characters beyond ASCII, A-Z in lower case."""
    return text.encode().translate(TERM_BYTES).split()


def _term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document its length in terms, and how often each of the numbered terms occurs in it."""
    schema = pa.schema([("doc_id", pa.int64()), ("length", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            lengths, terms, counts = [], [], []
            for text in texts:
                words = terms_of(text)
                found = Counter(filter(numbers.__contains__, words))
                lengths.append(len(words))
                terms.append([numbers[t] for t in found])
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, f.type) for c, f in zip((lengths, terms, counts), list(schema)[1:]))], schema=schema)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, length long, terms array<int>, counts array<int>")


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers from each start up to its end."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class ImpactLists:
    """Impact lists over some documents; entries come document by document."""

    def __init__(self, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        docs = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((-impacts, terms))
        self.list_docs, self.list_impacts = docs[order], impacts[order]
        self.list_starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.terms, self.impacts, self.doc_ends = terms, impacts, np.cumsum(sizes)
        self.doc_starts = self.doc_ends - sizes
        self.places = np.empty(len(order), np.int64)  # of each entry in its list
        self.places[order] = np.arange(len(order))

    def best(self, weights: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that may be among the ``k`` best, with their scores; ties for the last place included."""
        terms = np.array([t for t, w in weights.items() if w > 0 and self.list_starts[t] < self.list_starts[t + 1]], np.int64)
        weight = np.zeros(len(self.list_starts), np.int64)
        weight[terms] = [weights[t] for t in terms]
        starts, ends, factors = self.list_starts[terms], self.list_starts[terms + 1], weight[terms]
        met = np.zeros(len(self.doc_ends), bool)
        marked = [np.zeros(size + 1, bool) for size in ends - starts]  # the last place is never marked
        offset = np.zeros(len(weight), np.int64)
        offset[terms] = np.arange(len(terms))
        docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        position, read, step = starts.copy(), starts, k
        while len(terms) and (position < ends).any():
            upto = np.minimum(read + step, ends)
            new = np.unique(self.list_docs[_ranges(read, upto)])
            new = new[~met[new]]
            met[new] = True
            entries = _ranges(self.doc_starts[new], self.doc_ends[new])
            gains = weight[self.terms[entries]] * self.impacts[entries]
            total = np.concatenate([[0], np.cumsum(gains)])
            edges = np.concatenate([[0], np.cumsum(self.doc_ends[new] - self.doc_starts[new])])
            docs, scores = np.concatenate([docs, new]), np.concatenate([scores, total[edges[1:]] - total[edges[:-1]]])
            if len(docs) > k:
                last = np.partition(scores, -k)[-k]
                docs, scores = docs[scores >= last], scores[scores >= last]
            entries = entries[weight[self.terms[entries]] > 0]
            lists = offset[self.terms[entries]]
            by_list = np.argsort(lists, kind="stable")
            places = np.split(self.places[entries[by_list]], np.searchsorted(lists[by_list], np.arange(1, len(terms))))
            for i, found in enumerate(places):
                marked[i][found - starts[i]] = True
                position[i] += np.argmin(marked[i][position[i] - starts[i] :])
            open_lists = position < ends
            unseen = (factors[open_lists] * self.list_impacts[position[open_lists]]).sum()
            if len(docs) >= k and unseen < scores.min():
                break
            read, step = upto, step * 2
        return docs[scores > 0], scores[scores > 0]


def _best_of_tasks(counted: DataFrame, searches: list[tuple[int | None, dict[int, int]]], n_terms: int, n_docs: int, n_words: int, k: int) -> DataFrame:
    """Candidates for the ``k`` best documents of each search, from every task."""

    def answers(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        ids, missing, lengths, sizes, terms, counts = (np.concatenate(c) for c in zip(*held, strict=True))
        norms = np.array([100 - 25 + 25 * n * n_docs // n_words for n in lengths.tolist()], np.int64)
        counts = counts.astype(np.int64)
        lists = ImpactLists(sizes, terms, 1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(norms, sizes)), n_terms)
        for item_id, weights in searches:
            docs, scores = lists.best(weights, k)
            first = np.lexsort((ids[docs], missing[docs], -scores))[:k]
            docs, scores = docs[first], scores[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array([item_id] * len(docs), pa.int64()), pa.array(ids[docs], mask=missing[docs]), pa.array(scores)], ["item_id", "doc_id", "score"]
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            ids, terms = batch.column("doc_id"), batch.column("terms")
            held.append((
                ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False), batch.column("length").to_numpy(),
                np.diff(terms.offsets.to_numpy()), terms.flatten().to_numpy(), batch.column("counts").flatten().to_numpy(),
            ))
            if sum(len(h[4]) for h in held) >= LIST_ENTRIES:
                yield from answers(held)
                held = []
        if held:
            yield from answers(held)

    return counted.filter("length > 0").mapInArrow(run, "item_id long, doc_id long, score long")


def _search_blocks(items: DataFrame, block_bytes: int) -> Iterator[list[tuple[int | None, Counter]]]:
    """Term counts of the searches, a bounded number of bytes at a time."""
    texts = F.array_join(F.sort_array(F.collect_set("text")), " ")
    whole = items.select(F.col("item_id").cast("long").alias("item_id"), "text").groupBy("item_id").agg(texts.alias("text"))
    sized = with_running_totals(whole.withColumn("size", F.octet_length("text")), ["item_id"], ["size"])
    blocks = cut_lineage(sized.select("item_id", "text", F.floor(F.col("size_cum") / block_bytes).alias("block")))
    for (block,) in blocks.select("block").distinct().orderBy("block").toLocalIterator():
        yield [(r.item_id, Counter(terms_of(r.text))) for r in blocks.filter(F.col("block") == block).toLocalIterator()]


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` documents with the highest scores for the text of each item.

    With N documents that have a term, L terms in them and df documents with
    the term in question, its weight is floor(1000 ln((2N + 2) / (2df + 1))). A
    document of n terms has the norm m = 75 + 25nN div L, and a term that
    occurs tf times in it adds its weight times 10^9 tf div (1000tf + 12m), as
    often as the item holds the term.

    Returns item_id, rank (from 1), doc_id and score; documents that score 0
    are left out, and equal scores rank by doc_id with null last. Texts without
    terms, null among them, find nothing and are never found. Different texts
    of one item_id make up one search; rows that repeat both count once.
    Repeated documents are found as often as they stand there. Documents are
    read once per ``block_bytes`` of search texts.
    """
    found = []
    for searches in _search_blocks(items, block_bytes):
        numbers = {term: i for i, term in enumerate(sorted(set().union(*(c for _, c in searches))))}
        counted = cut_lineage(_term_counts(docs, numbers))
        n_docs, n_words = counted.filter("length > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
        holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # the terms of this block at most
        weight = {i: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for i, df in holding.items()}
        weighted = [(item, {numbers[t]: n * weight[numbers[t]] for t, n in terms.items() if numbers[t] in weight}) for item, terms in searches]
        found.append(_best_of_tasks(counted, weighted, len(numbers), n_docs, n_words, k))
    if not found:
        return items.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    best = reduce(DataFrame.union, found).withColumn("salt", F.spark_partition_id() % SALTS)
    for part in (["item_id", "salt"], ["item_id"]):
        order = Window.partitionBy(*part).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")
