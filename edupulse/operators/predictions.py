"""Stored dropout predictions: latest per student, risk levels, as-of risk scores, alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edupulse.functions.expressions import risk_label, week_start

PREDICTION_COLUMNS = [
    "student_id", "prediction_id", "model_version", "predicted_at", "dropout_prob", "risk_label",
    "features_snapshot",
]


def latest_prediction(predictions: DataFrame) -> DataFrame:
    """Each student's newest prediction: greatest ``predicted_at``, then greatest ``prediction_id``.

    Written as a ``max_by`` aggregate, so partial aggregation keeps a student
    with a very long history from loading one task.
    """
    order_key = F.struct(F.col("predicted_at"), F.col("prediction_id"))
    payload = F.struct(*[F.col(c) for c in PREDICTION_COLUMNS if c != "student_id"])
    latest = predictions.filter(F.col("student_id").isNotNull()).groupBy("student_id").agg(
        F.max_by(payload, order_key).alias("_p")
    )
    return latest.select(
        "student_id",
        "_p.prediction_id",
        "_p.model_version",
        "_p.predicted_at",
        F.col("_p.dropout_prob").cast("double").alias("dropout_prob"),
        "_p.risk_label",
        "_p.features_snapshot",
    )


def label_predictions(predictions: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Relabel every stored probability at ``threshold``; the stored label is ignored."""
    return predictions.select(
        "prediction_id",
        F.col("dropout_prob").cast("double").alias("dropout_prob"),
        risk_label("dropout_prob", threshold).alias("risk_label"),
    )


def _midnight_utc(d) -> F.Column:
    return F.timestamp_seconds(F.unix_date(d).cast("long") * F.lit(86400))


def update_risk_scores(weekly: DataFrame, predictions: DataFrame, grace_days: int = 8) -> DataFrame:
    """Set ``dropout_risk_score`` from the latest prediction made before ``week_start + grace_days``.

    An as-of join: weekly rows and predictions of a student are merged into
    one time line and each weekly row takes the last probability seen before
    its cut-off. The window runs per student over one row per active week
    plus one per scoring run, never over pairs of rows. No row is added or
    removed.
    """
    cols = [c for c in weekly.columns if c != "dropout_risk_score"]
    # Weekly rows travel through the time line whole, so the weekly plan runs once.
    marks = weekly.select(
        *cols,
        _midnight_utc(F.date_add(F.col("week_start"), grace_days)).alias("_t"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast("long").alias("_pid"),
        F.lit(None).cast("double").alias("_prob"),
    )
    preds = predictions.filter(F.col("student_id").isNotNull() & F.col("predicted_at").isNotNull()).select(
        "student_id",
        F.col("predicted_at").alias("_t"),
        F.lit(1).alias("_kind"),
        F.col("prediction_id").alias("_pid"),
        F.col("dropout_prob").cast("double").alias("_prob"),
    )
    line = marks.unionByName(preds, allowMissingColumns=True)
    w = (
        Window.partitionBy("student_id")
        .orderBy("_t", "_kind", "_pid")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        line.withColumn("_last", F.last(F.when(F.col("_kind") == 1, F.col("_prob")), ignorenulls=True).over(w))
        .filter(F.col("_kind") == 0)
        .select(*cols, F.col("_last").alias("dropout_risk_score"))
    )


def set_risk_scores(weekly: DataFrame, scored: DataFrame) -> DataFrame:
    """Replace ``dropout_risk_score`` of the weekly rows whose student and week are in ``scored``; keep the others."""
    new = scored.select("student_id", "week_start", F.col("dropout_prob").cast("double").alias("_new"))
    j = weekly.join(new, ["student_id", "week_start"], "left")
    kept = [c for c in weekly.columns if c != "dropout_risk_score"]
    return j.select(*kept, F.coalesce("_new", "dropout_risk_score").alias("dropout_risk_score"))


ALERT_PREFIX = "Risque de décrochage "


def alert_candidates(predictions: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Dropout-risk alerts for students whose latest prediction is high or critical.

    The message holds the upper-case label, the probability as a whole
    percent (half to even, from the stored decimal) and the week.
    """
    labelled = latest_prediction(predictions).withColumn("_label", risk_label("dropout_prob", threshold))
    hot = labelled.filter(F.col("_label").isin("high", "critical"))
    week = week_start("predicted_at")
    pct = F.bround(F.col("dropout_prob").cast("decimal(5,4)") * F.lit(100), 0).cast("long").cast("string")
    message = F.concat(
        F.lit(ALERT_PREFIX),
        F.upper(F.col("_label")),
        F.lit(" (prob="),
        pct,
        F.lit("%) — semaine "),
        F.date_format(week, "yyyy-MM-dd"),
    )
    return hot.select(
        "student_id",
        F.lit("dropout_risk").alias("alert_type"),
        F.when(F.col("_label") == "critical", F.lit("critical")).otherwise(F.lit("warning")).alias("severity"),
        message.alias("message"),
        week.alias("week_start"),
        F.col("dropout_prob"),
    )


def generate_alerts(predictions: DataFrame, alerts: DataFrame, threshold: float = 0.5) -> DataFrame:
    """New alerts: candidates without an alert of the same student and message on record."""
    existing = alerts.select("student_id", "message")
    return alert_candidates(predictions, threshold).join(existing, ["student_id", "message"], "left_anti").select(
        "student_id", "alert_type", "severity", "message", "week_start", "dropout_prob"
    )


def as_alert_rows(new_alerts: DataFrame, triggered_at=None) -> DataFrame:
    """Shape new alerts as rows of the alert store, with a stable id and a trigger time.

    The id is a 63-bit hash of the student and message, so a rerun produces
    the same ids instead of duplicates.
    """
    ts = F.current_timestamp() if triggered_at is None else F.lit(triggered_at).cast("timestamp")
    return new_alerts.select(
        F.abs(F.xxhash64("student_id", "message")).alias("alert_id"),
        "student_id",
        "alert_type",
        "severity",
        "message",
        ts.alias("triggered_at"),
        F.lit(None).cast("timestamp").alias("resolved_at"),
        F.lit(None).cast("string").alias("resolved_by"),
    )
