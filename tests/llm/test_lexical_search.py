"""Ranked search against scoring every document by the stated formula."""

import math
import random
import re
from collections import Counter

import numpy as np

from edupulse.llm import lexical_search as ls

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, items, k):
    counted = [(doc_id, Counter(plain_terms(text))) for doc_id, text in docs]
    counted = [(doc_id, c) for doc_id, c in counted if c]
    n_docs, n_words = len(counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    found = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counted:
            norm = 100 - 25 + 25 * c.total() * n_docs // n_words
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * norm))
                for t in plain_terms(text) if t in c
            )
            if score:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        found += [(item_id, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:k], 1)]
    return sorted(found, key=str)


def search(docs, items, **options):
    return sorted((tuple(r) for r in ls.best_documents(docs, items, **options).collect()), key=str)


def test_terms():
    for text in ("Ab-c1 É_x ÀB\x00ñ", "", "...", "ſK 漢字,9"):
        assert [t.decode() for t in ls.terms_of(text)] == plain_terms(text)


def test_best_of_random_documents(spark):
    rng = random.Random(5)
    words = [f"w{min(int(rng.paretovariate(0.6)), 300)}" for _ in range(6000)]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([3, 8, 60])))) for i in range(900)]
    docs += [(i, docs[i % 7][1]) for i in range(900, 1100)]  # many equal scores
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(25)]
    frames = spark.createDataFrame(docs, "doc_id long, text string").repartition(5), spark.createDataFrame(items, "item_id long, text string")
    want = plain_search(docs, items, 20)
    assert search(*frames) == want
    assert search(*frames, block_bytes=100) == want


def test_odd_documents_and_items(spark, odd_documents):
    items = [(1, "The mat, the MAT"), (2, None), (3, ""), (4, "nobody"), (5, "endless 漢字 zzz"), (None, "cat"), (1, "The mat, the MAT")]
    docs = [tuple(r) for r in odd_documents.select("doc_id", "text").collect()]
    got = search(odd_documents, spark.createDataFrame(items, "item_id long, text string"), k=3)
    assert got == plain_search(docs, items[:-1], 3)


def test_empty_tables(spark, odd_documents, no_documents):
    items = spark.createDataFrame([(1, "cat")], "item_id long, text string")
    assert search(no_documents, items) == []
    assert search(odd_documents, items.limit(0)) == []


def test_search_stops_before_the_end_of_the_lists():
    rng = np.random.default_rng(1)
    sizes = np.full(20_000, 2)
    terms = np.tile([0, 1], 20_000)
    impacts = np.repeat(rng.permutation(20_000), 2)  # both lists in the same order
    lists = ls.ImpactLists(sizes, terms, impacts, 2)
    lists.list_docs[200:20_000] = lists.list_docs[20_200:] = 10**9  # reading on would fail
    docs, scores = lists.best({0: 1, 1: 3}, 5)
    assert sorted(scores.tolist(), reverse=True)[:5] == [4 * (19_999 - i) for i in range(5)] and len(docs) >= 5
