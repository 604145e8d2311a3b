"""Reference SQL (DuckDB dialect) for the reports on how students fare."""

from edupulse.operators.features_sql import BASE, CLEAN_EVENTS_CTE
from edupulse.operators.reports_sql import RESOLVE_ALERTS_SQL

EARLY_WARNING_REPORT_SQL = """
WITH first_alert AS (
  SELECT student_id, CAST(min(triggered_at) AT TIME ZONE 'UTC' AS DATE) AS alerted
  FROM alerts WHERE lower(trim(alert_type)) = 'dropout_risk' AND triggered_at IS NOT NULL GROUP BY student_id
), s AS (
  SELECT DISTINCT student_id, cohort_id, coalesce(lower(trim(status)) = 'dropped_out', false) AS gone, dropout_date FROM students
), j AS (
  SELECT s.*, f.alerted, gone AND dropout_date IS NOT NULL AS dropout FROM s LEFT JOIN first_alert f USING (student_id)
)
SELECT cohort_id, count(*) AS n_students, count(*) FILTER (WHERE dropout) AS n_dropouts,
  count(*) FILTER (WHERE dropout AND alerted < dropout_date) AS n_warned,
  count(*) FILTER (WHERE dropout AND alerted >= dropout_date) AS n_late,
  count(*) FILTER (WHERE dropout AND alerted IS NULL) AS n_missed,
  count(*) FILTER (WHERE dropout AND alerted < dropout_date) / nullif(CAST(count(*) FILTER (WHERE dropout) AS DOUBLE), 0) AS warned_rate,
  CAST(median(dropout_date - alerted) FILTER (WHERE dropout AND alerted < dropout_date) AS DOUBLE) AS median_lead_days,
  count(alerted) AS n_alerted, count(alerted) FILTER (WHERE NOT gone) AS n_alerted_stayed
FROM j GROUP BY cohort_id"""

COHORT_RETENTION_SQL = f"""
{BASE},
member AS (SELECT DISTINCT student_id, cohort_id FROM students WHERE cohort_id IS NOT NULL),
span AS (
  SELECT DISTINCT cohort_id, CAST(date_trunc('week', start_date) AS DATE) AS first_week,
    least((SELECT max(week_start) FROM weekly), CAST(date_trunc('week', end_date) AS DATE)) AS last_week
  FROM cohorts
), week AS (
  SELECT cohort_id, first_week, CAST(unnest(generate_series(CAST(first_week AS TIMESTAMP), CAST(last_week AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS week_start
  FROM span
)
SELECT k.cohort_id, CAST((k.week_start - k.first_week) // 7 AS INTEGER) AS week_no, k.week_start,
  n.n_students, count(w.student_id) AS n_active, CAST(count(w.student_id) AS DOUBLE) / n.n_students AS retention
FROM week k JOIN (SELECT cohort_id, count(*) AS n_students FROM member GROUP BY cohort_id) n USING (cohort_id) LEFT JOIN (SELECT * FROM weekly JOIN member USING (student_id)) w ON w.cohort_id = k.cohort_id AND w.week_start = k.week_start
GROUP BY k.cohort_id, k.week_start, k.first_week, n.n_students"""

SILENT_STUDENTS_SQL = f"""
{BASE},
newest AS (
  SELECT student_id, CAST(dropout_prob AS DOUBLE) AS dropout_prob, predicted_at FROM predictions
  QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY predicted_at DESC, prediction_id DESC) = 1
), enrolled AS (SELECT DISTINCT student_id, cohort_id FROM students WHERE lower(trim(status)) = 'enrolled')
SELECT e.student_id, e.cohort_id, l.last_active_week,
  CAST(((SELECT max(week_start) FROM weekly) - l.last_active_week) // 7 AS INTEGER) AS weeks_idle, n.dropout_prob, n.predicted_at
FROM enrolled e
LEFT JOIN (SELECT student_id, max(week_start) AS last_active_week FROM weekly GROUP BY student_id) l USING (student_id)
LEFT JOIN newest n USING (student_id)
WHERE e.student_id NOT IN (SELECT student_id FROM weekly WHERE week_start = (SELECT max(week_start) FROM weekly))"""

MODULE_DIFFICULTY_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
e AS (SELECT *, event_type IN ('quiz_pass', 'quiz_fail') AS result, CAST(event_type = 'quiz_pass' AS DOUBLE) AS passed FROM clean WHERE module_id IS NOT NULL)
SELECT module_id, count(DISTINCT student_id) AS n_students, count(*) FILTER (WHERE result) AS n_results,
  avg(passed) FILTER (WHERE result) AS pass_rate, avg(passed) FILTER (WHERE result AND attempt_number = 1) AS first_try_pass_rate,
  avg(score) FILTER (WHERE result) AS avg_score,
  avg(CAST(event_type = 'assignment_late' AS DOUBLE)) FILTER (WHERE event_type IN ('assignment_late', 'assignment_submit')) AS late_rate
FROM e GROUP BY module_id"""

MODEL_VERSION_OUTCOMES_SQL = """
WITH p AS (
  SELECT student_id, model_version, CAST(dropout_prob AS DOUBLE) AS prob, CAST(predicted_at AT TIME ZONE 'UTC' AS DATE) AS day FROM predictions
), s AS (
  SELECT DISTINCT student_id, coalesce(lower(trim(status)) = 'dropped_out', false) AS gone, dropout_date FROM students
), j AS (
  SELECT model_version, prob, CAST(gone AND dropout_date <= day + 56 AS INTEGER) AS label FROM p JOIN s USING (student_id)
  WHERE day + 56 <= (SELECT max(day) FROM p) AND NOT (gone AND (dropout_date IS NULL OR dropout_date <= day))
), r AS (
  SELECT *, rank() OVER (PARTITION BY model_version ORDER BY prob) + (count(*) OVER (PARTITION BY model_version, prob) - 1) / 2.0 AS place FROM j
)
SELECT model_version, count(*) AS n_scored, CAST(sum(label) AS BIGINT) AS n_dropouts, avg(prob) AS mean_prob, avg(label) AS dropout_rate,
  avg((prob - label) * (prob - label)) AS brier,
  (sum(place) FILTER (WHERE label = 1) - sum(label) * (sum(label) + 1) / 2.0) / nullif(CAST(sum(label) * (count(*) - sum(label)) AS DOUBLE), 0) AS roc_auc
FROM r GROUP BY model_version"""

ALERT_FOLLOW_UP_SQL = f"""
{BASE},
resolved AS ({RESOLVE_ALERTS_SQL}),
s AS (SELECT DISTINCT student_id, coalesce(lower(trim(status)) = 'dropped_out', false) AS gone, dropout_date FROM students),
f AS (
  SELECT student_id, lower(trim(severity)) AS severity, triggered_at, coalesce(resolved_at BETWEEN triggered_at AND triggered_at + INTERVAL 7 DAY, false) AS handled,
    CAST(triggered_at AT TIME ZONE 'UTC' AS DATE) AS day, CAST(date_trunc('week', triggered_at AT TIME ZONE 'UTC') AS DATE) AS week
  FROM resolved WHERE lower(trim(alert_type)) = 'dropout_risk' AND triggered_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY triggered_at, alert_id) = 1
), k AS (
  SELECT f.*, coalesce(gone AND dropout_date > day, false) AS has_left,
    (SELECT coalesce(sum(login_count), 0) / 4.0 FROM weekly w WHERE w.student_id = f.student_id AND w.week_start BETWEEN f.week - 28 AND f.week - 7) AS before,
    (SELECT coalesce(sum(login_count), 0) / 4.0 FROM weekly w WHERE w.student_id = f.student_id AND w.week_start BETWEEN f.week + 7 AND f.week + 28) AS after
  FROM f JOIN s USING (student_id) WHERE f.week + 28 <= (SELECT max(week_start) FROM weekly)
)
SELECT severity, handled, count(*) AS n_students, avg(before) AS logins_before, avg(after) AS logins_after, avg(CAST(has_left AS INTEGER)) AS dropout_rate
FROM k GROUP BY severity, handled"""
