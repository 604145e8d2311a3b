"""Source mixes against plain targets and seat by seat apportionment."""

import pytest
from pyspark.sql import functions as F

from edupulse.llm import mixing


def _plain_targets(sizes, weights, most=3):
    """Deal out all words by weight, again and again, until no source is above its limit."""
    target, open_, left = dict.fromkeys(sizes, 0.0), set(sizes), float(sum(sizes.values()))
    while open_ and left > 1e-9:
        total = sum(weights[s] for s in open_)
        for s in open_:
            target[s] += left * weights[s] / total
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in open_)
        for s in list(open_):
            if target[s] >= most * sizes[s]:
                target[s] = most * sizes[s]
                open_.remove(s)
    return target


def _documents(spark):
    sizes = {"a": 4000, "b": 90, "c": 2500, "é": 700, None: 300, "empty": 0}
    rows, doc_id = [], 0
    for source, words in sizes.items():
        left = words
        while left or not words:
            n = min(left, 1 + doc_id * 37 % 120)
            rows.append((doc_id, source, " ".join(["w"] * n)))
            doc_id, left = doc_id + 1, left - n
            if not words:
                break
    return sizes, spark.createDataFrame(rows, "doc_id long, source string, text string")


def test_sources_come_near_their_targets(spark):
    sizes, docs = _documents(spark)
    order = sorted(s for s in sizes if s is not None) + [None]
    want = _plain_targets(sizes, {s: 1 + i % 3 for i, s in enumerate(order)})
    mixed = mixing.mix_sources(docs, mixing.source_weights(docs)).collect()
    assert len(mixed) == docs.count()
    for source, size in sizes.items():
        own = [r for r in mixed if r.source == source]
        assert {r.source_size for r in own} == {size}
        assert own[0].target == pytest.approx(want[source])
        assert abs(sum(r.taken for r in own) - want[source]) <= 24
    assert all(r.taken <= 3 * r.size for r in mixed)
    assert mixed and {tuple(r)[:6] for r in mixed} == {tuple(r)[:6] for r in mixing.mix_sources(docs, mixing.source_weights(docs)).collect()}


def test_blocks_go_to_the_highest_quotients(spark):
    weights = {"a": 53.0, "b": 24.0, "c": 23.0, "d": 0.5, "e": 0.0}
    parties = spark.createDataFrame(list(weights.items()), "party string, weight double")
    for seats in (0, 1, 2, 7, 100, 1001):
        won = dict.fromkeys(weights, 0)
        for _ in range(seats):
            won[min(weights, key=lambda p: (-weights[p] / (2 * won[p] + 1), p))] += 1
        got = mixing.apportion(parties, [], "party", "weight", F.lit(seats)).collect()
        assert {r.party: r.quota for r in got} == won


def test_many_shards_add_up(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_ROWS", 10)
    sizes, docs = _documents(spark)
    mixed = mixing.mix_sources(docs, mixing.source_weights(docs)).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"))
    shards = docs.count() / 10 + len(sizes)
    assert all(abs(r.taken - r.target) <= 24 * shards for r in mixed.collect())


def test_taken_texts_are_whole_copies_and_word_ranges(spark):
    row = spark.createDataFrame([(" one  two\nthree four ", 2, [(1, 3)])], "text string, passes long, runs array<struct<first:long,last:long>>")
    texts = row.select(mixing.taken_texts(F.col("text"), F.col("passes"), F.col("runs")).alias("t")).first().t
    assert texts == [" one  two\nthree four "] * 2 + ["two\nthree "]


def test_odd_documents_and_none(odd_documents, no_documents):
    mixed = mixing.mix_sources(odd_documents, mixing.source_weights(odd_documents)).collect()
    assert len(mixed) == odd_documents.count()
    assert {r.size for r in mixed if r.doc_id in (2, 3, 4)} == {0}
    assert all(0 <= r.taken <= 3 * r.size for r in mixed)
    assert mixing.mix_sources(no_documents, mixing.source_weights(no_documents)).count() == 0
