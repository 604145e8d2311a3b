"""Prediction, alert and report jobs over a folder of platform tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.functions.expressions import age_group as age_group_expr
from edupulse.operators import alerts as al
from edupulse.operators import forecast_store as fs
from edupulse.operators import predictions as pr
from edupulse.operators import reports as rp
from edupulse.operators.features import last_known_values
from edupulse.plans.feature_jobs import clean_events, weekly_features
from edupulse.session import cut_lineage
from edupulse.sources.tables import read_table, table_exists, write_parquet_table


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


def latest_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.latest_prediction(_t(spark, source_dir, "predictions"))


def risk_label(spark: SparkSession, source_dir: str, threshold: float = 0.5) -> DataFrame:
    return pr.label_predictions(_t(spark, source_dir, "predictions"), threshold)


def generate_alerts(spark: SparkSession, source_dir: str, threshold: float = 0.5) -> DataFrame:
    return pr.generate_alerts(_t(spark, source_dir, "predictions"), _t(spark, source_dir, "alerts"), threshold)


def run_generate_alerts(spark: SparkSession, source_dir: str, alert_store: str, triggered_at=None) -> DataFrame:
    """Append new alerts to the alert store at ``alert_store``; return the appended rows."""
    return append_alerts(spark, source_dir, _t(spark, source_dir, "predictions"), 0.5, alert_store, triggered_at)


def append_alerts(spark: SparkSession, source_dir: str, predictions: DataFrame, threshold: float, alert_store: str,
                  triggered_at=None) -> DataFrame:
    """Raise alerts from ``predictions`` unless the alerts table or the store already has them."""
    known = _t(spark, source_dir, "alerts").select("student_id", "message")
    if table_exists(spark, alert_store):
        known = known.union(spark.read.parquet(alert_store).select("student_id", "message"))
    new = cut_lineage(pr.as_alert_rows(pr.generate_alerts(predictions, known, threshold), triggered_at))
    new.write.mode("append").parquet(alert_store)
    return new


def update_risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.update_risk_scores(weekly_features(spark, source_dir), _t(spark, source_dir, "predictions"))


def run_update_risk_scores(spark: SparkSession, source_dir: str, out_path: str) -> DataFrame:
    """Write the weekly table with risk scores to a new location and return it as read back."""
    write_parquet_table(update_risk_scores(spark, source_dir), out_path, partition_by=["week_start"])
    return spark.read.parquet(out_path)


def age_group(spark: SparkSession, source_dir: str) -> DataFrame:
    return _t(spark, source_dir, "students").select("student_id", "age", age_group_expr("age").alias("age_group"))


def open_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return al.open_alerts(_t(spark, source_dir, "alerts"))


def resolve_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return al.resolve_alerts(_t(spark, source_dir, "alerts"), _t(spark, source_dir, "alert_resolutions"))


def run_resolve_alerts(spark: SparkSession, source_dir: str, out_path: str) -> DataFrame:
    """Write the resolved alert table to a new location; return applied and unknown request counts."""
    write_parquet_table(resolve_alerts(spark, source_dir), out_path)
    return al.resolution_counts(_t(spark, source_dir, "alerts"), _t(spark, source_dir, "alert_resolutions"))


def alert_backlog_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return al.alert_backlog_by_cohort(resolve_alerts(spark, source_dir), _t(spark, source_dir, "students"))


def list_alerts(spark: SparkSession, source_dir: str, severity: str | None = None, resolved: bool | None = None,
                student_id: int | None = None, limit: int = 100, offset: int = 0) -> DataFrame:
    return al.list_alerts(_t(spark, source_dir, "alerts"), student_id, severity, resolved, limit, offset)


def student_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.student_detail(
        _t(spark, source_dir, "students"), latest_prediction(spark, source_dir), update_risk_scores(spark, source_dir)
    )


def cohort_weeks(spark: SparkSession, source_dir: str, cohort_name: str | None = None,
                 student_id: int | None = None) -> DataFrame:
    """Weekly rows of the cohorts with a name, or of one student's cohort."""
    return rp.cohort_weeks(weekly_features(spark, source_dir), _t(spark, source_dir, "students"),
                           _t(spark, source_dir, "cohorts"), cohort_name, student_id)


def cohort_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.cohort_summary(_t(spark, source_dir, "cohorts"), _t(spark, source_dir, "students"))


def cohort_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.cohort_stats(_t(spark, source_dir, "cohorts"), _t(spark, source_dir, "students"),
                           weekly_features(spark, source_dir))


def cohort_risk_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.cohort_risk_distribution(_t(spark, source_dir, "cohorts"), _t(spark, source_dir, "students"),
                                       latest_prediction(spark, source_dir))


def cohort_weekly_engagement(spark: SparkSession, source_dir: str, n_weeks: int = 16) -> DataFrame:
    return rp.cohort_weekly_engagement(update_risk_scores(spark, source_dir), _t(spark, source_dir, "students"), n_weeks)


def approx_cohort_weekly_engagement(spark: SparkSession, source_dir: str, n_weeks: int = 16) -> DataFrame:
    return rp.cohort_weekly_engagement(update_risk_scores(spark, source_dir), _t(spark, source_dir, "students"),
                                       n_weeks, approximate=True)


def dropout_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.dropout_by_cohort(_t(spark, source_dir, "cohorts"), _t(spark, source_dir, "students"))


def risk_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.risk_distribution(_t(spark, source_dir, "students"), latest_prediction(spark, source_dir))


def global_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.global_kpis(_t(spark, source_dir, "students"), last_known_values(weekly_features(spark, source_dir)),
                          _t(spark, source_dir, "alerts"), latest_prediction(spark, source_dir))


def list_students(spark: SparkSession, source_dir: str, cohort_id: int | None = None, status: str | None = None,
                  risk_label: str | None = None, limit: int = 50, offset: int = 0) -> DataFrame:
    return rp.list_students(_t(spark, source_dir, "students"), latest_prediction(spark, source_dir),
                            cohort_id, status, risk_label, limit, offset)


def list_predictions(spark: SparkSession, source_dir: str, student_id: int | None = None,
                     risk_label: str | None = None, limit: int = 100, offset: int = 0) -> DataFrame:
    return rp.list_predictions(_t(spark, source_dir, "predictions"), student_id, risk_label, limit, offset)


def student_trend(spark: SparkSession, source_dir: str, n_weeks: int = 12) -> DataFrame:
    return rp.student_trend(update_risk_scores(spark, source_dir), n_weeks)


def top_at_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.top_at_risk(_t(spark, source_dir, "students"), latest_prediction(spark, source_dir))


def student_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.student_progress(_t(spark, source_dir, "students"), weekly_features(spark, source_dir))


def engagement_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.engagement_heatmap(_t(spark, source_dir, "students"), latest_prediction(spark, source_dir),
                                 weekly_features(spark, source_dir))


def engagement_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.engagement_history(update_risk_scores(spark, source_dir))


def cohort_series(spark: SparkSession, source_dir: str, scored_only: bool = True) -> DataFrame:
    return rp.cohort_series(update_risk_scores(spark, source_dir), _t(spark, source_dir, "students"), scored_only)


def approx_weekly_active_students(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.active_students_by_week(clean_events(spark, source_dir))


def replace_cohort_forecasts(spark: SparkSession, source_dir: str) -> DataFrame:
    return fs.replace_cohort_forecasts(_t(spark, source_dir, "forecast_runs"))


def run_replace_cohort_forecasts(spark: SparkSession, source_dir: str, store_path: str) -> DataFrame:
    """Write the forecast store after all runs to ``store_path``, a new location, and read it back."""
    write_parquet_table(replace_cohort_forecasts(spark, source_dir), store_path, sort_within=["cohort_id", "metric"])
    return spark.read.parquet(store_path)


def list_forecasts(
    spark: SparkSession, source_dir: str, cohort_id: int | None = None, metric: str | None = None,
    future_only: bool = True,
) -> DataFrame:
    return fs.list_forecasts(replace_cohort_forecasts(spark, source_dir), cohort_id, metric, future_only)


def forecast_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    return fs.forecast_timeline(cohort_series(spark, source_dir, scored_only=False),
                                replace_cohort_forecasts(spark, source_dir))


def student_overview(spark: SparkSession, source_dir: str, clusters: DataFrame) -> DataFrame:
    """Students with the given cluster assignment and their latest prediction."""
    return rp.student_overview(_t(spark, source_dir, "students"), latest_prediction(spark, source_dir), clusters)


def mean_risk_by_attribute(spark: SparkSession, source_dir: str, clusters: DataFrame | None = None) -> DataFrame:
    """Mean latest dropout probability by gender and by scholarship; clusters do not affect it."""
    students = _t(spark, source_dir, "students")
    if clusters is None:
        clusters = students.select("student_id", F.lit(None).cast("int").alias("cluster_id"),
                                   F.lit(None).cast("string").alias("cluster_name"))
    return rp.mean_risk_by_attribute(student_overview(spark, source_dir, clusters))


def audit_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule violations of the cohorts, students, events, predictions and alerts tables."""
    from edupulse.operators.audit import audit_constraints as audit

    names = ["cohorts", "students", "lms_events", "predictions", "alerts"]
    return audit({n: _t(spark, source_dir, n) for n in names})


def bulk_load_tables(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                     truncate: bool = False) -> DataFrame:
    """Load cohorts, students and events into ``target_dir``.

    Without a target, a new folder inside the session's checkpoint folder is
    used, so repeated runs never write over each other or over their input.
    """
    import uuid

    from edupulse.sources.bulk_load import bulk_load

    if target_dir is None:
        base = spark.sparkContext.getCheckpointDir()
        if not base:
            raise ValueError("give target_dir or set a checkpoint folder")
        target_dir = f"{base.rstrip('/')}/bulk-load-{uuid.uuid4().hex}"
    return bulk_load(spark, source_dir, target_dir, truncate)
