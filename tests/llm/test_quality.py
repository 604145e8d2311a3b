"""The quality classifier on texts it has not seen."""

import random

from pyspark.sql import functions as F

from edupulse.llm import quality


def _texts(seed, n):
    """Calm sentences (1) and shouted, tabular or stuttering junk (0), made up for this test."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices(["la", "ri", "to", "men", "sa"], k=rng.randint(1, 4))) for _ in range(rng.randint(3, 60))]
        junk = [" ".join(w.upper() + "!!" for w in words), " | ".join(words), " ".join(w for w in words for _ in range(8))]
        rows.append((i, junk[i % 3], 0) if i % 2 else (i, " ".join(words) + ".", 1))
    return rows


def test_unseen_texts_are_told_apart(spark):
    schema = "doc_id long, text string, quality int"
    seen, unseen = (spark.createDataFrame(_texts(s, n), schema) for s, n in ((1, 400), (2, 200)))
    model = quality.fit_quality(seen.drop("quality"), seen.select("doc_id", "quality"), max_examples=300)
    scored = unseen.select("quality", model.score("text").alias("p")).collect()
    assert all(0 <= r.p <= 1 for r in scored)
    assert sum((r.p >= 0.5) == (r.quality == 1) for r in scored) >= 0.95 * len(scored)


def test_odd_documents_labels_and_none(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 1), (1, 1), (3, None), (None, 0), (5, 0), (99, 1)], "doc_id long, quality int")
    model = quality.fit_quality(odd_documents, labels)
    scores = odd_documents.select("text", model.score("text").alias("p")).collect()
    assert len(scores) == odd_documents.count() and all(0 <= r.p <= 1 for r in scores)
    assert len({r.p for r in scores if not (r.text or "").strip()}) == 1
    untrained = quality.fit_quality(no_documents, labels.limit(0))
    assert {r.p for r in odd_documents.select(untrained.score("text").alias("p")).collect()} == {0.5}
    assert no_documents.select(untrained.score(F.col("text")).alias("p")).count() == 0
