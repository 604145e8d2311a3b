"""Segmentation and recommendation jobs over a folder of platform tables.

Jobs that describe a given segmentation take ``labels``: a DataFrame of
student_id and cluster_id. ``assign_clusters`` and ``cluster_students``
produce such labels with k-means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edupulse.operators import recommendations as rc
from edupulse.operators import segments as sg
from edupulse.plans.feature_jobs import weekly_features
from edupulse.session import cut_lineage
from edupulse.sources.tables import read_table, write_parquet_table

SEED = 42


def student_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return sg.student_profile(weekly_features(spark, source_dir))


def cluster_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardized student profiles, the points of the segmentation, materialised for repeated fits."""
    return cut_lineage(sg.standardize_points(student_profile(spark, source_dir)))


def name_clusters(spark: SparkSession, source_dir: str, labels: DataFrame) -> DataFrame:
    return sg.name_clusters(cluster_points(spark, source_dir), labels)


def centroid_importance(spark: SparkSession, source_dir: str, labels: DataFrame) -> DataFrame:
    return sg.centroid_importance(cluster_points(spark, source_dir), labels)


def cluster_distribution(spark: SparkSession, source_dir: str, labels: DataFrame) -> DataFrame:
    return sg.cluster_distribution(labels, name_clusters(spark, source_dir, labels))


def silhouette(spark: SparkSession, source_dir: str, labels: DataFrame) -> DataFrame:
    return sg.silhouette(cluster_points(spark, source_dir), labels)


def attach_clusters(spark: SparkSession, source_dir: str, labels: DataFrame) -> DataFrame:
    """Weekly rows with segment ids of ``labels`` and names ranked from their centroids."""
    return sg.attach_clusters(weekly_features(spark, source_dir), labels, name_clusters(spark, source_dir, labels))


def next_week_improvement(spark: SparkSession, source_dir: str, labels: DataFrame) -> DataFrame:
    return rc.next_week_improvement(attach_clusters(spark, source_dir, labels))


def recent_behaviour(spark: SparkSession, source_dir: str) -> DataFrame:
    return rc.recent_behaviour(weekly_features(spark, source_dir))


def lead_correlations(spark: SparkSession, source_dir: str, labels: DataFrame) -> DataFrame:
    return rc.lead_correlations(attach_clusters(spark, source_dir, labels))


def top_behaviours(spark: SparkSession, source_dir: str, labels: DataFrame) -> DataFrame:
    return rc.top_behaviours(lead_correlations(spark, source_dir, labels))


def cluster_targets(spark: SparkSession, source_dir: str, labels: DataFrame) -> DataFrame:
    return rc.cluster_targets(attach_clusters(spark, source_dir, labels))


def recommend(spark: SparkSession, source_dir: str, labels: DataFrame) -> DataFrame:
    return rc.recommend(attach_clusters(spark, source_dir, labels))


def core_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardized per-student means of the four core measures."""
    profile = sg.student_profile(weekly_features(spark, source_dir), sg.CORE_FEATURES)
    return cut_lineage(sg.standardize_points(profile, sg.CORE_FEATURES))


def assign_clusters(spark: SparkSession, source_dir: str, k: int = 4, restarts: int = 10) -> DataFrame:
    """Four k-means segments on the core measures, numbered and named by engagement."""
    labels, _, _, _ = sg.segment(core_points(spark, source_dir), k, restarts, SEED, sg.CORE_FEATURES)
    return labels


def select_k(spark: SparkSession, source_dir: str) -> DataFrame:
    return sg.select_k(cluster_points(spark, source_dir), range(2, 7), 10, SEED)


def _chosen_k(points: DataFrame, k: int) -> int:
    if k:
        return k
    best = sg.select_k(points, range(2, 7), 10, SEED).filter(F.col("is_best")).first()  # one row
    return int(best["k"]) if best else 2


def cluster_students(spark: SparkSession, source_dir: str, k: int = 0, restarts: int = 20) -> DataFrame:
    """k-means segments of the standardized profiles, k chosen by silhouette when 0."""
    points = cluster_points(spark, source_dir)
    labels, _, _, _ = sg.segment(points, _chosen_k(points, k), restarts, SEED)
    return labels


def run_cluster_students(spark: SparkSession, source_dir: str, model_dir: str, k: int = 0) -> DataFrame:
    """Segment students and save the model: centroids with names, k and inertia, and feature importance."""
    points = cluster_points(spark, source_dir)
    k = _chosen_k(points, k)
    labels, names, centers, inertia = sg.segment(points, k, 20, SEED)
    rows = [(i, centers[i], float(inertia), int(k)) for i in range(len(centers))]
    model = spark.createDataFrame(rows, "cluster_id int, centroid array<double>, inertia double, k int")
    model = model.join(names.select("cluster_id", "cluster_name", "engagement"), "cluster_id", "left")
    write_parquet_table(model.coalesce(1), f"{model_dir}/centroids")
    write_parquet_table(sg.centroid_importance(points, labels), f"{model_dir}/centroid_importance")
    write_parquet_table(labels, f"{model_dir}/assignments")
    return spark.read.parquet(f"{model_dir}/assignments")


def recommend_among_peers(weekly: DataFrame, peers: DataFrame, k: int = 4, restarts: int = 10) -> DataFrame:
    """Recommendations from segments, correlations and targets within each group of peers.

    ``peers`` has student_id and an int column group; students without a group get nothing.
    """
    weekly = cut_lineage(weekly.join(peers, "student_id"))
    profile = sg.student_profile(weekly, sg.CORE_FEATURES).join(peers, "student_id")
    points = cut_lineage(sg.standardize_points(profile, sg.CORE_FEATURES, ["group"]))
    labels = cut_lineage(sg.segment_peers(points, k, restarts, SEED, sg.CORE_FEATURES))
    # A segment of one group is another than that of the next.
    numbered = labels.select("student_id", (F.col("group") * k + F.col("cluster_id")).alias("cluster_id"))
    recs = rc.recommend(weekly.drop("group").join(numbered, "student_id"))
    return recs.withColumn("cluster_id", F.col("cluster_id") % k).withColumn("cluster_name", sg.segment_name(F.col("cluster_id"))).select(
        "student_id", "cluster_id", "cluster_name", "rank", "behaviour", "action_type", "current_value",
        "target_value", "correlation", "expected_gain_pct",
    )


def recommend_all(spark: SparkSession, source_dir: str, scope: str = "all") -> DataFrame:
    """Recommendations for every student with the four-group segmentation.

    ``scope='all'`` compares each student with all students; ``'cohort'``
    segments, correlates and sets targets within each cohort, those without
    one being a cohort of their own.
    """
    weekly = weekly_features(spark, source_dir)
    if scope == "all":
        return recommend_among_peers(weekly, weekly.select("student_id").distinct().withColumn("group", F.lit(0)))
    if scope != "cohort":
        raise ValueError("scope must be 'all' or 'cohort'")
    members = read_table(spark, source_dir, "students").groupBy("student_id").agg(F.min("cohort_id").alias("cohort_id"))
    order = F.row_number().over(Window.orderBy("cohort_id"))  # a row per cohort
    cohorts = members.select("cohort_id").distinct().withColumn("group", order)
    same = members["cohort_id"].eqNullSafe(cohorts["cohort_id"])
    return recommend_among_peers(weekly, members.join(F.broadcast(cohorts), same).select("student_id", "group"))
