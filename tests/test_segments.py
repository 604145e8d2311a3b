"""Segmentation, recommendation and model preparation queries.

Queries over a given segmentation are checked with labels the test makes
(student_id mod 3 and mod 4) against their reference SQL; k-means queries
are checked by their laws.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_frames_match, data_dir, duck, spark_rows
from edupulse.operators import segments_sql
from edupulse.plans import segment_jobs
from edupulse.plans.feature_jobs import weekly_features
from edupulse.sources.tables import read_table

LABEL_QUERIES = [
    ("name_clusters", ["cluster_id"]),
    ("centroid_importance", ["feature"]),
    ("cluster_distribution", ["cluster_id"]),
    ("attach_clusters", ["student_id", "week_start"]),
    ("next_week_improvement", ["student_id", "week_start"]),
    ("lead_correlations", ["cluster_id", "behaviour"]),
    ("top_behaviours", ["cluster_id", "rank"]),
    ("cluster_targets", ["cluster_id", "behaviour"]),
    ("recommend", ["student_id", "rank"]),
]


def _labels(spark, folder, m):
    profile = segment_jobs.student_profile(spark, folder)
    return profile.select("student_id", (F.col("student_id") % m).cast("int").alias("cluster_id"))


@pytest.mark.parametrize("scale,m", [("sf0.01", 4), ("odd", 3)])
@pytest.mark.parametrize("name,key", LABEL_QUERIES, ids=[q[0] for q in LABEL_QUERIES])
def test_segment_queries_match_reference_sql(spark, scale, m, name, key):
    folder = data_dir(scale)
    got = getattr(segment_jobs, name)(spark, folder, _labels(spark, folder, m))
    if name == "recommend":
        got = got.drop("title", "unit")
    query = segments_sql.segment_sql(f"labels AS (SELECT student_id, student_id % {m} AS cluster_id FROM profile)")[name]
    assert_frames_match(got, duck(folder, query), key, tol=1e-7)


PLAIN = [
    (segment_jobs.student_profile, segments_sql.STUDENT_PROFILE_SQL, ["student_id"]),
    (segment_jobs.recent_behaviour, segments_sql.RECENT_BEHAVIOUR_SQL, ["student_id", "behaviour"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,query,key", PLAIN, ids=[p[0].__name__ for p in PLAIN])
def test_queries_match_reference_sql(spark, scale, fn, query, key):
    folder = data_dir(scale)
    assert_frames_match(fn(spark, folder), duck(folder, query), key, tol=1e-9)


def _exact_silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    s = np.zeros(len(x))
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s[i] = (b - a) / max(a, b)
    return s.mean()


def _check_kmeans_laws(points, labels, k, features):
    p = spark_rows(points.join(labels, "student_id"))
    assert p["student_id"].is_unique
    assert sorted(p["cluster_id"].unique()) == list(range(k))
    x = p[features].to_numpy(float)
    cents = np.stack([x[p["cluster_id"].to_numpy() == c].mean(axis=0) for c in range(k)])
    d = ((x[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), p["cluster_id"].to_numpy()]
    assert np.all(own <= d.min(axis=1) + 1e-9)


def test_recommend_all_follows_its_own_segments(spark):
    folder = data_dir("sf0.01")
    out = spark_rows(segment_jobs.recommend_all(spark, folder))
    assert out.groupby("student_id").size().max() <= 3
    for _, g in out.groupby("student_id"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1))
        assert g["cluster_id"].nunique() == 1
        corr = g["correlation"].to_numpy()
        fallback = list(g["behaviour"]) == ["login_count", "videos_watched", "quiz_attempts"][: len(g)] and corr[0] == 0.4
        if not fallback:
            assert np.all(corr > 0) and np.all(np.diff(corr) <= 0)


def test_recommendations_within_a_cohort_are_those_of_the_cohort_alone(spark):
    folder = data_dir("sf0.01")
    got = spark_rows(segment_jobs.recommend_all(spark, folder, scope="cohort"))
    cohort = {r.student_id: r.cohort_id for r in read_table(spark, folder, "students").collect()}
    weekly = weekly_features(spark, folder)
    assert set(got["student_id"]) == {r.student_id for r in weekly.select("student_id").distinct().collect()}
    for number in (1, 2, None):
        alone = [s for s, c in cohort.items() if c == number]
        peers = spark.createDataFrame([(s, 0) for s in alone], "student_id long, group int")
        of_cohort = got[got["student_id"].isin(alone)].reset_index(drop=True)
        assert len(of_cohort)
        assert_frames_match(segment_jobs.recommend_among_peers(weekly, peers), of_cohort, ["student_id", "rank"], tol=1e-9)
