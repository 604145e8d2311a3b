"""Declared schemas of the platform tables and of the raw source files.

Tables are always read with these schemas, never inferred. Times are UTC
instants (``TimestampType``); stored probabilities and grades are decimals.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 platform event types, in the order of the event catalogue.
EVENT_TYPES = [
    "login", "logout", "video_view", "quiz_attempt", "quiz_pass", "quiz_fail",
    "forum_post", "forum_reply", "assignment_submit", "assignment_late",
    "resource_download", "live_session_join", "live_session_leave",
]

# Student status values of the platform.
STATUSES = ["enrolled", "graduated", "dropped_out", "suspended"]

# Risk labels from lowest to highest, and alert severities.
RISK_LABELS = ["low", "medium", "high", "critical"]
SEVERITIES = ["info", "warning", "critical"]

# The nine weekly measures of the feature table, in order.
WEEKLY_MEASURES = [
    "login_count", "total_time_min", "videos_watched", "quiz_attempts",
    "quiz_pass_rate", "avg_score", "forum_posts", "assignments_on_time",
    "assignments_late",
]

# Measures that get a rolling four-row mean and a week-on-week change.
CORE_MEASURES = ["login_count", "total_time_min", "quiz_pass_rate", "avg_score"]
TREND_COLUMNS = [f"{c}_trend4" for c in CORE_MEASURES]
DELTA_COLUMNS = [f"{c}_delta" for c in CORE_MEASURES]

# Student attributes used by the dropout model, after the weekly columns.
STATIC_FEATURES = ["entry_grade", "has_job", "scholarship", "distance_km", "age", "gender_enc"]

# The 23 ordered model features and the 17 monitored for drift.
MODEL_FEATURES = WEEKLY_MEASURES + TREND_COLUMNS + DELTA_COLUMNS + STATIC_FEATURES
DRIFT_FEATURES = WEEKLY_MEASURES + TREND_COLUMNS + DELTA_COLUMNS
TARGET = "label_dropout"

# Per-student clustering features and the behaviours a recommendation can target.
CLUSTER_FEATURES = [
    "login_count", "total_time_min", "videos_watched", "quiz_attempts",
    "quiz_pass_rate", "avg_score", "forum_posts", "assignments_on_time",
]
BEHAVIOURS = [
    "login_count", "total_time_min", "videos_watched", "quiz_attempts",
    "quiz_pass_rate", "forum_posts", "assignments_on_time",
]

# Weekly series that are forecast per cohort.
FORECAST_METRICS = ["avg_logins", "avg_time_min", "avg_quiz_pass_rate", "dropout_risk_p50"]

# Segment names from the most to the least engaged.
SEGMENT_NAMES = ["Très engagé", "Engagé", "Passif", "À risque"]


def _s(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


L, I, S, D, B = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.BooleanType()
SH, DT, TS = T.ShortType(), T.DateType(), T.TimestampType()

COHORTS = _s(
    ("cohort_id", I, False), ("name", S, True), ("start_date", DT, True), ("end_date", DT, True),
    ("program", S, True), ("capacity", I, True), ("created_at", TS, True),
)
STUDENTS = _s(
    ("student_id", L, False), ("uuid", S, True), ("cohort_id", I, True), ("first_name", S, True),
    ("last_name", S, True), ("email", S, True), ("age", SH, True), ("gender", S, True),
    ("has_job", B, True), ("scholarship", B, True), ("distance_km", T.DecimalType(7, 2), True),
    ("entry_grade", T.DecimalType(4, 2), True), ("enrollment_date", DT, True), ("status", S, True),
    ("dropout_date", DT, True), ("created_at", TS, True), ("updated_at", TS, True),
)
LMS_EVENTS = _s(
    ("event_id", L, False), ("student_id", L, True), ("module_id", I, True), ("event_type", S, True),
    ("event_ts", TS, True), ("duration_sec", I, True), ("score", D, True), ("attempt_number", SH, True),
    ("metadata", S, True), ("created_at", TS, True),
)
PREDICTIONS = _s(
    ("prediction_id", L, False), ("student_id", L, True), ("model_version", S, True),
    ("predicted_at", TS, True), ("dropout_prob", T.DecimalType(5, 4), True), ("risk_label", S, True),
    ("features_snapshot", S, True),
)
ALERTS = _s(
    ("alert_id", L, False), ("student_id", L, True), ("alert_type", S, True), ("severity", S, True),
    ("message", S, True), ("triggered_at", TS, True), ("resolved_at", TS, True), ("resolved_by", S, True),
)
ALERT_RESOLUTIONS = _s(("alert_id", L, True), ("resolved_by", S, True), ("requested_at", TS, True))
FORECAST_RUNS = _s(
    ("run_id", L, True), ("cohort_id", I, True), ("cohort_name", S, True), ("metric", S, True),
    ("ds", DT, True), ("yhat", D, True), ("yhat_lower", D, True), ("yhat_upper", D, True),
    ("is_future", B, True), ("created_at", TS, True),
)
OULAD_INFO = _s(
    ("id_student", L, True), ("code_module", S, True), ("code_presentation", S, True), ("gender", S, True),
    ("region", S, True), ("highest_education", S, True), ("imd_band", S, True), ("age_band", S, True),
    ("num_of_prev_attempts", I, True), ("studied_credits", I, True), ("disability", S, True),
    ("final_result", S, True), ("line_no", L, True),
)
OULAD_VLE = _s(
    ("id_student", L, True), ("code_module", S, True), ("code_presentation", S, True),
    ("id_site", L, True), ("date", I, True), ("sum_click", I, True),
)
OULAD_ASSESSMENTS = _s(
    ("id_assessment", L, True), ("code_module", S, True), ("code_presentation", S, True),
    ("assessment_type", S, True), ("date", S, True), ("weight", D, True),
)
OULAD_SUBMISSIONS = _s(
    ("id_assessment", L, True), ("id_student", L, True), ("date_submitted", I, True),
    ("is_banked", I, True), ("score", S, True),
)
UCI_RECORDS = _s(
    ("record_no", L, True), ("marital_status", I, True), ("application_mode", I, True), ("course", I, True),
    ("daytime_evening_attendance", I, True), ("previous_qualification_grade", D, True),
    ("admission_grade", D, True), ("displaced", I, True), ("debtor", I, True),
    ("tuition_fees_up_to_date", I, True), ("gender", I, True), ("scholarship_holder", I, True),
    ("international", I, True), ("age_at_enrollment", I, True),
    ("cu_1st_sem_enrolled", I, True), ("cu_1st_sem_evaluations", I, True),
    ("cu_1st_sem_approved", I, True), ("cu_1st_sem_grade", D, True),
    ("cu_2nd_sem_enrolled", I, True), ("cu_2nd_sem_evaluations", I, True),
    ("cu_2nd_sem_approved", I, True), ("cu_2nd_sem_grade", D, True),
    ("unemployment_rate", D, True), ("target", S, True),
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "cohorts": COHORTS,
    "students": STUDENTS,
    "lms_events": LMS_EVENTS,
    "predictions": PREDICTIONS,
    "alerts": ALERTS,
    "alert_resolutions": ALERT_RESOLUTIONS,
    "forecast_runs": FORECAST_RUNS,
    "oulad_info": OULAD_INFO,
    "oulad_vle": OULAD_VLE,
    "oulad_assessments": OULAD_ASSESSMENTS,
    "oulad_submissions": OULAD_SUBMISSIONS,
    "uci_records": UCI_RECORDS,
}

# The clean event table written by ingestion.
CLEAN_EVENTS = _s(
    ("event_id", L, False), ("student_id", L, False), ("module_id", I, True), ("event_type", S, False),
    ("event_ts", TS, False), ("week_start", DT, False), ("duration_sec", I, True), ("score", D, True),
    ("attempt_number", SH, True), ("metadata", S, True), ("created_at", TS, True),
)
