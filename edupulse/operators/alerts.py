"""Alert store operations: open alerts, staff resolutions and backlog per cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupulse.functions.expressions import norm
from edupulse.functions.positions import with_position

ALERT_COLUMNS = [
    "alert_id", "student_id", "alert_type", "severity", "message", "triggered_at", "resolved_at", "resolved_by",
]


def open_alerts(alerts: DataFrame) -> DataFrame:
    """Unresolved alerts, numbered newest first (``triggered_at``, then ``alert_id``)."""
    unresolved = alerts.filter(F.col("resolved_at").isNull()).select(
        "alert_id", "student_id", "alert_type", "severity", "message", "triggered_at", "resolved_by"
    )
    ranked = with_position(unresolved, [F.col("triggered_at").desc(), F.col("alert_id").desc()], name="_pos")
    return ranked.withColumn("row_num", (F.col("_pos") + 1).cast("int")).drop("_pos")


def latest_requests(resolutions: DataFrame) -> DataFrame:
    """The winning request per alert: latest ``requested_at``, then greatest ``resolved_by`` (null lowest)."""
    return resolutions.filter(F.col("alert_id").isNotNull()).groupBy("alert_id").agg(
        F.max(F.struct("requested_at", "resolved_by")).alias("_req")
    )


def resolve_alerts(alerts: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Apply close requests: the latest request of an alert sets who resolved it and when.

    Requests for unknown alerts add nothing; alerts without requests are unchanged.
    """
    req = latest_requests(resolutions)
    j = alerts.join(req, "alert_id", "left")
    has = F.col("_req").isNotNull()
    return j.select(
        "alert_id",
        "student_id",
        "alert_type",
        "severity",
        "message",
        "triggered_at",
        F.when(has, F.col("_req.requested_at")).otherwise(F.col("resolved_at")).alias("resolved_at"),
        F.when(has, F.col("_req.resolved_by")).otherwise(F.col("resolved_by")).alias("resolved_by"),
    )


def resolution_counts(alerts: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Requests applied to known alerts and requests naming unknown ids."""
    ids = alerts.select("alert_id").distinct().withColumn("_known", F.lit(True))
    j = resolutions.join(ids, "alert_id", "left")
    return j.agg(
        F.count_if(F.col("_known").isNotNull()).alias("requests_applied"),
        F.count_if(F.col("_known").isNull()).alias("requests_unknown"),
    )


def alert_backlog_by_cohort(resolved: DataFrame, students: DataFrame) -> DataFrame:
    """Open and resolved counts and the oldest open alert per cohort and normalised severity."""
    j = resolved.join(students.select("student_id", "cohort_id"), "student_id", "left")
    return (
        j.withColumn("severity", norm("severity"))
        .groupBy("cohort_id", "severity")
        .agg(
            F.count_if(F.col("resolved_at").isNull()).alias("n_open"),
            F.count_if(F.col("resolved_at").isNotNull()).alias("n_resolved"),
            F.min(F.when(F.col("resolved_at").isNull(), F.col("triggered_at"))).alias("oldest_open_at"),
        )
    )


def list_alerts(
    alerts: DataFrame,
    student_id: int | None = None,
    severity: str | None = None,
    resolved: bool | None = None,
    limit: int = 100,
    offset: int = 0,
) -> DataFrame:
    """One page of alerts, newest first, with the unpaged total."""
    from edupulse.operators.reports import page

    if not 1 <= limit <= 500:
        raise ValueError("limit must be within 1-500")
    df = alerts
    if student_id is not None:
        df = df.filter(F.col("student_id") == F.lit(student_id))
    if severity is not None:
        df = df.filter(F.col("severity") == F.lit(severity))
    if resolved is True:
        df = df.filter(F.col("resolved_at").isNotNull())
    elif resolved is False:
        df = df.filter(F.col("resolved_at").isNull())
    df = df.select("alert_id", "student_id", "alert_type", "severity", "message", "triggered_at", "resolved_at")
    return page(df, [F.col("triggered_at").desc(), F.col("alert_id").desc()], limit, offset)
