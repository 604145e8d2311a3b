"""Approximate neighbours against exact cosines."""

import numpy as np
from pyspark.sql import functions as F

from edupulse.llm import nearest


def _exact(ids, vectors, query, k):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit @ unit[query]
    order = [i for i in np.lexsort((ids, -cosines)) if i != query][:k]
    return ids[order].tolist(), cosines[order].tolist()


def test_most_true_neighbours_are_found(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_VECTORS", 1500)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 20)
    vectors = np.random.default_rng(1).normal(size=(4000, 32))
    vectors[100:110] = vectors[100]  # ties
    ids = np.arange(4000)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(frame, F.col("vec_id") % 100 == 0, k=5).orderBy("query_id", "rank").collect()
    hits = 0
    for query in range(0, 4000, 100):
        own = [r for r in found if r.query_id == query]
        want, cosines = _exact(ids, vectors, query, 5)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        hits += len({r.vec_id for r in own} & set(want))
        if query == 100:
            assert [r.vec_id for r in own] == [101, 102, 103, 104, 105] and np.allclose([r.score for r in own], 1)
    assert hits >= 0.9 * 5 * 40


def test_copies_of_any_number_give_their_smallest_ids(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_VECTORS", 1500)
    vectors = np.random.default_rng(2).normal(size=(4500, 16))
    copies = np.arange(4500) % 3 == 1
    vectors[copies] = vectors[1]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(frame, F.col("vec_id").isin(1, 7, 3001, 4498), k=5).orderBy("query_id", "rank").collect()
    got = {query: [r.vec_id for r in found if r.query_id == query] for query in (1, 7, 3001, 4498)}
    assert got == {1: [4, 7, 10, 13, 16], 7: [1, 4, 10, 13, 16], 3001: [1, 4, 7, 10, 13], 4498: [1, 4, 7, 10, 13]}
    assert all(np.isclose(r.score, 1) for r in found)


def test_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.1]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (7, []), (None, [1.0, 0.0]), (1, [2.0, 0.1]), (8, [0.0, 3.0])]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, rank int")
    found = nearest.nearest_neighbours(frame, F.col("vec_id") % 2 == 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(0, 1, 1), (0, 2, 8), (8, 1, 1), (8, 2, 0)]
    assert nearest.nearest_neighbours(frame.limit(0), F.col("vec_id") % 2 == 0).count() == 0


def test_the_most_frequent_length_counts(spark):
    # Made-up vectors; every third one is cut short.
    for cut in range(3):
        rows = [(i, [1.0, float(i)] if i % 3 == cut else [1.0, float(i), 1.0]) for i in range(30)]
        frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        found = nearest.nearest_neighbours(frame, F.lit(True), k=1)
        assert {r.query_id for r in found.collect()} == {i for i in range(30) if i % 3 != cut}


def test_all_true_neighbours_are_found_when_everything_is_compared(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_VECTORS", 700)
    vectors = np.random.default_rng(3).normal(size=(2000, 48))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {q: [] for q in range(0, 2000, 100)}
    for r in nearest.nearest_neighbours(frame, F.col("vec_id") % 100 == 0, share=1.0).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    assert got == {q: _exact(np.arange(2000), vectors, q, 5)[0] for q in got}
