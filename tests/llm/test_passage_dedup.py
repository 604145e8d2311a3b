"""Removed passages against looking up every string of every text."""

import random

import numpy as np
import pytest

from edupulse.llm import passage_dedup as pd


def plain_removal(rows, match):
    first = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - match + 1):
            key = data[i : i + match]
            order = pd.NO_ID if doc_id is None else doc_id
            first[key] = min(first.get(key, pd.NO_ID), order)
    found = []
    for doc_id, text in rows:
        data = (text or "").encode()
        order = pd.NO_ID if doc_id is None else doc_id
        removed = bytearray(len(data))
        for i in range(len(data) - match + 1):
            if first[data[i : i + match]] < order:
                removed[i : i + match] = b"\1" * match
        kept = bytes(b for b, r in zip(data, removed) if not r)
        runs = sum(1 for i, r in enumerate(removed) if r and not (i and removed[i - 1]))
        found.append((doc_id, len(data), sum(removed), runs, kept))
    return sorted(found, key=str)


def removal(docs, **options):
    rows = pd.remove_repeats(docs, **options).collect()
    return sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows), key=str)


@pytest.mark.parametrize("slice_bytes", [2_000, 1 << 20])
def test_passages_shared_by_random_texts(spark, slice_bytes):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdeéñ漢 ", k=rng.randint(1, 9)))
    passages = [" ".join(word() for _ in range(rng.randint(8, 60))) for _ in range(12)]
    rows = []
    for i in range(150):
        parts = [" ".join(word() for _ in range(rng.randint(0, 40)))]
        for _ in range(rng.randint(0, 3)):
            whole = rng.choice(passages)
            cut = sorted(rng.choices(range(len(whole) + 1), k=2)) if rng.random() < 0.5 else (0, len(whole))
            parts += [whole[slice(*cut)], word()]
        rows.append((i * 13 % 150, "".join(parts)))
    rows += [(1000 + i, rows[i % 3][1]) for i in range(40)]  # whole copies
    rows += [(2000, "ab" * 300), (2001, "b" + "ab" * 200), (2002, "a" * 400), (2003, "a" * 130), (2003, "a" * 70)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert removal(docs, slice_bytes=slice_bytes) == plain_removal(rows, 50)


@pytest.mark.parametrize("match", [26, 50])
def test_odd_documents(odd_documents, match):
    rows = [tuple(r) for r in odd_documents.select("doc_id", "text").collect()]
    rows = [(i, t) for i, t in rows]
    assert removal(odd_documents, match=match) == plain_removal(rows, match)


def test_no_documents(no_documents):
    assert removal(no_documents) == []


def test_column_order_equals_sorting_the_suffixes():
    rng = np.random.default_rng(4)
    pieces = [bytes(rng.choice(list(b"abc\0"), rng.integers(1, 30)).astype(np.uint8)) for _ in range(60)]
    sizes = np.array([len(p) for p in pieces])
    before, common = pd._column_sorted(np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(sizes), sizes)
    suffixes = sorted((p[k:] , i, k) for i, p in enumerate(pieces) for k in range(len(p) + 1))
    shared = lambda a, b: next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    assert common.tolist() == [0] + [shared(a[0], b[0]) for a, b in zip(suffixes, suffixes[1:])]
    assert before.tolist() == [pieces[i][k - 1] if k else pd.START for _, i, k in suffixes]
