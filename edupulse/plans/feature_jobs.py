"""Feature jobs over a folder of platform tables.

Each job takes a session and the folder holding the Parquet tables and
returns a lazy DataFrame; the ``run_*`` jobs also write their results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.functions.expressions import engagement_score as engagement_expr
from edupulse.operators import features as feat
from edupulse.sources.ingest import ingest_lms_events as _ingest
from edupulse.sources.tables import read_table, write_parquet_table


def clean_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated, deduplicated events with their UTC week."""
    return _ingest(spark, source_dir)


def weekly_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nine measures per student and active week."""
    return feat.weekly_features(clean_events(spark, source_dir))


def feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide weekly feature table with trends, deltas, attributes and label."""
    return feat.build_feature_table(clean_events(spark, source_dir), read_table(spark, source_dir, "students"))


def recent_weeks(spark: SparkSession, source_dir: str, n_weeks: int = 4) -> DataFrame:
    return feat.recent_weeks(weekly_features(spark, source_dir), n_weeks)


def feature_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.feature_summary(feature_table(spark, source_dir))


def latest_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.latest_features(feature_table(spark, source_dir))


def engagement_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Engagement score (0-100) of every student-week."""
    return weekly_features(spark, source_dir).select("student_id", "week_start", engagement_expr().alias("engagement_score"))


def engagement_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display band of every student-week's engagement score."""
    from edupulse.operators.reports import engagement_band as band

    return band(engagement_score(spark, source_dir))


def last_known_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.last_known_values(weekly_features(spark, source_dir))


def least_engaged_latest_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students by the engagement of their own latest week, least engaged first."""
    return feat.least_engaged_latest_week(feature_table(spark, source_dir))


def run_build_feature_table(
    spark: SparkSession, source_dir: str, feature_path: str, weekly_path: str
) -> DataFrame:
    """Write the wide feature table by week and replace the narrow weekly table.

    Returns the summary of the written feature table (rows, students, weeks,
    positive-label rate), read back from what was written.
    """
    features = feature_table(spark, source_dir)
    write_parquet_table(features, feature_path, partition_by=["week_start"], sort_within=["student_id"])
    written = spark.read.parquet(feature_path)
    write_parquet_table(written.select(*feat.WEEKLY_COLUMNS), weekly_path, mode="overwrite")
    return feat.feature_summary(written)


def feature_rows_of_week(features: DataFrame, week: str | None = None) -> DataFrame:
    """Rows of one week, by default the latest week of the table."""
    if week is not None:
        return features.filter(F.col("week_start") == F.lit(week).cast("date"))
    latest = features.agg(F.max("week_start").alias("_w"))
    return features.join(F.broadcast(latest), features["week_start"] == latest["_w"]).drop("_w")
