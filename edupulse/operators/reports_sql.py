"""Reference SQL (DuckDB dialect) for the prediction, alert and report queries.

Each constant states over the raw tables what the Spark query of the same
name returns; the test suite compares the two.
"""

from edupulse.operators.features_sql import BASE, engagement_expr


def half_up_sql(num: str, den: str, digits: int) -> str:
    """Exact ``num / den`` of integers rounded half away from zero; null when den is 0."""
    s = 10 ** digits
    return (
        f"(CASE WHEN coalesce({den}, 0) = 0 THEN NULL ELSE "
        f"CAST(sign({num}) * ((abs({num}) * {2 * s} + ({den})) // (2 * ({den}))) AS DOUBLE) / {s}.0::DOUBLE END)"
    )


def round_even_sql(x: str, digits: int) -> str:
    s = float(10 ** digits)
    return f"(round_even(({x}) * {s}::DOUBLE, 0) / {s}::DOUBLE)"


LATEST_CTE = """
latest AS (
  SELECT student_id, prediction_id, model_version, predicted_at, CAST(dropout_prob AS DOUBLE) AS dropout_prob,
    risk_label, features_snapshot
  FROM (
    SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY predicted_at DESC, prediction_id DESC) AS rn
    FROM predictions WHERE student_id IS NOT NULL
  ) WHERE rn = 1
)"""

SCORED_CTE = """
risk AS (
  SELECT student_id, week_start, dropout_risk_score FROM (
    SELECT w.student_id, w.week_start, CAST(p.dropout_prob AS DOUBLE) AS dropout_risk_score,
      row_number() OVER (PARTITION BY w.student_id, w.week_start ORDER BY p.predicted_at DESC, p.prediction_id DESC) AS rn
    FROM weekly w JOIN predictions p
      ON p.student_id = w.student_id AND (p.predicted_at AT TIME ZONE 'UTC') < CAST(w.week_start + 8 AS TIMESTAMP)
  ) WHERE rn = 1
),
scored AS (SELECT w.*, r.dropout_risk_score FROM weekly w LEFT JOIN risk r USING (student_id, week_start))"""

SCORED_BASE = f"{BASE},\n{SCORED_CTE}"

RISK_CASE = """CASE WHEN {p} IS NULL THEN NULL WHEN {p} < 0.2::DOUBLE THEN 'low' WHEN {p} < 0.5::DOUBLE THEN 'medium'
  WHEN {p} < 0.75::DOUBLE THEN 'high' ELSE 'critical' END"""

WEEK_OF = "CAST(date_trunc('week', {t} AT TIME ZONE 'UTC') AS DATE)"

LATEST_PREDICTION_SQL = f"WITH {LATEST_CTE} SELECT * FROM latest"

RISK_LABEL_SQL = f"""
SELECT prediction_id, CAST(dropout_prob AS DOUBLE) AS dropout_prob,
  {RISK_CASE.format(p="CAST(dropout_prob AS DOUBLE)")} AS risk_label
FROM predictions"""

GENERATE_ALERTS_SQL = f"""WITH {LATEST_CTE},
lab AS (
  SELECT l.*, p.dropout_prob AS dec_prob, {RISK_CASE.format(p="l.dropout_prob")} AS label
  FROM latest l JOIN predictions p USING (prediction_id)
),
cand AS (
  SELECT student_id, 'dropout_risk' AS alert_type,
    CASE WHEN label = 'critical' THEN 'critical' ELSE 'warning' END AS severity,
    'Risque de décrochage ' || upper(label) || ' (prob=' || CAST(CAST(round_even(dec_prob * 100, 0) AS BIGINT) AS VARCHAR)
      || '%) — semaine ' || strftime({WEEK_OF.format(t="predicted_at")}, '%Y-%m-%d') AS message,
    {WEEK_OF.format(t="predicted_at")} AS week_start, dropout_prob
  FROM lab WHERE label IN ('high', 'critical')
)
SELECT * FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM alerts a WHERE a.student_id = c.student_id AND a.message = c.message)"""

UPDATE_RISK_SCORES_SQL = f"{SCORED_BASE} SELECT * FROM scored"

AGE_GROUP_SQL = """
SELECT student_id, age,
  CASE WHEN age IS NULL OR age <= 0 OR age > 99 THEN NULL WHEN age <= 21 THEN '≤21' WHEN age <= 25 THEN '22-25'
       WHEN age <= 30 THEN '26-30' ELSE '30+' END AS age_group
FROM students"""

OPEN_ALERTS_SQL = """
SELECT alert_id, student_id, alert_type, severity, message, triggered_at, resolved_by,
  CAST(row_number() OVER (ORDER BY triggered_at DESC, alert_id DESC) AS INTEGER) AS row_num
FROM alerts WHERE resolved_at IS NULL"""

RESOLVED_CTE = """
req AS (
  SELECT alert_id, requested_at, resolved_by FROM (
    SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY requested_at DESC, resolved_by DESC NULLS LAST) AS rn
    FROM alert_resolutions WHERE alert_id IS NOT NULL
  ) WHERE rn = 1
),
resolved AS (
  SELECT a.alert_id, a.student_id, a.alert_type, a.severity, a.message, a.triggered_at,
    CASE WHEN r.alert_id IS NOT NULL THEN r.requested_at ELSE a.resolved_at END AS resolved_at,
    CASE WHEN r.alert_id IS NOT NULL THEN r.resolved_by ELSE a.resolved_by END AS resolved_by
  FROM alerts a LEFT JOIN req r ON a.alert_id = r.alert_id
)"""

RESOLVE_ALERTS_SQL = f"WITH {RESOLVED_CTE} SELECT * FROM resolved"

ALERT_BACKLOG_BY_COHORT_SQL = f"""WITH {RESOLVED_CTE}
SELECT v.cohort_id, lower(trim(r.severity)) AS severity,
  count(*) FILTER (WHERE r.resolved_at IS NULL) AS n_open,
  count(*) FILTER (WHERE r.resolved_at IS NOT NULL) AS n_resolved,
  min(r.triggered_at) FILTER (WHERE r.resolved_at IS NULL) AS oldest_open_at
FROM resolved r LEFT JOIN students v ON r.student_id = v.student_id
GROUP BY 1, 2"""

LIST_ALERTS_SQL = """
WITH m AS (
  SELECT alert_id, student_id, alert_type, severity, message, triggered_at, resolved_at
  FROM alerts WHERE severity = 'critical' AND resolved_at IS NULL
)
SELECT *, CAST(row_number() OVER (ORDER BY triggered_at DESC, alert_id DESC) AS INTEGER) AS row_num,
  (SELECT count(*) FROM m) AS total
FROM m ORDER BY triggered_at DESC, alert_id DESC LIMIT 100 OFFSET 0"""

TREND_ROWS_CTE = """
trend_rows AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY week_start DESC) AS rk FROM scored)
  WHERE rk <= 12
)"""

STUDENT_TREND_SQL = f"""{SCORED_BASE},{TREND_ROWS_CTE}
SELECT student_id, week_start, CAST(rk AS INTEGER) AS week_rank, login_count, total_time_min, quiz_pass_rate,
  avg_score, forum_posts, dropout_risk_score
FROM trend_rows"""

STUDENT_DETAIL_SQL = f"""{SCORED_BASE},{TREND_ROWS_CTE},
{LATEST_CTE},
nested AS (
  SELECT student_id, list({{'week_start': week_start, 'login_count': login_count, 'total_time_min': total_time_min,
    'quiz_pass_rate': quiz_pass_rate, 'avg_score': avg_score, 'forum_posts': forum_posts,
    'dropout_risk_score': dropout_risk_score}} ORDER BY week_start DESC) AS trend
  FROM trend_rows GROUP BY student_id
)
SELECT s.student_id, s.uuid, s.cohort_id, s.first_name, s.last_name, s.email, s.age, s.gender, s.status,
  s.enrollment_date, s.dropout_date, l.prediction_id, l.dropout_prob, l.risk_label, l.predicted_at, l.model_version,
  coalesce(n.trend, []) AS trend
FROM students s LEFT JOIN latest l ON s.student_id = l.student_id LEFT JOIN nested n ON s.student_id = n.student_id"""

COHORT_WEEKS_SQL = f"""{BASE}
SELECT * FROM weekly WHERE student_id IN (
  SELECT student_id FROM students WHERE cohort_id IN (
    SELECT cohort_id FROM cohorts WHERE name = (SELECT name FROM cohorts WHERE cohort_id = 3)))"""

_COUNTS_CTE = """
sc AS (
  SELECT cohort_id, count(*) AS total_students,
    count(*) FILTER (WHERE status IS NOT NULL AND lower(trim(status)) <> 'dropped_out') AS active_students,
    count(*) FILTER (WHERE lower(trim(status)) = 'dropped_out') AS dropout_count
  FROM students GROUP BY cohort_id
),
base AS (
  SELECT c.cohort_id, c.name, c.program, c.start_date, c.end_date, c.capacity,
    coalesce(sc.total_students, 0) AS total_students, coalesce(sc.active_students, 0) AS active_students,
    coalesce(sc.dropout_count, 0) AS dropout_count
  FROM cohorts c LEFT JOIN sc ON c.cohort_id = sc.cohort_id
)"""

COHORT_SUMMARY_SQL = f"""WITH {_COUNTS_CTE}
SELECT *, {half_up_sql("dropout_count", "total_students", 4)} AS dropout_rate,
  CAST(row_number() OVER (ORDER BY start_date DESC, cohort_id) AS INTEGER) AS row_num
FROM base"""

COHORT_STATS_SQL = f"""{BASE},{_COUNTS_CTE},
wk AS (
  SELECT s.cohort_id, sum(w.login_count) AS logins, count(*) AS nrows,
    sum(CAST(round_even(w.avg_score * 100.0::DOUBLE, 0) AS BIGINT)) AS score_units, count(w.avg_score) AS nscores
  FROM weekly w JOIN students s ON w.student_id = s.student_id GROUP BY s.cohort_id
)
SELECT b.*, {half_up_sql("b.dropout_count", "b.total_students", 4)} AS dropout_rate,
  {half_up_sql("wk.logins", "wk.nrows", 2)} AS avg_login_week,
  {half_up_sql("wk.score_units", "wk.nscores * 100", 2)} AS avg_score
FROM base b LEFT JOIN wk ON b.cohort_id = wk.cohort_id"""

COHORT_RISK_DISTRIBUTION_SQL = f"""WITH {LATEST_CTE},
labels(risk_label) AS (VALUES ('low'), ('medium'), ('high'), ('critical')),
counts AS (
  SELECT s.cohort_id, l.risk_label, count(*) AS n FROM students s JOIN latest l ON s.student_id = l.student_id
  WHERE l.risk_label IN ('low', 'medium', 'high', 'critical') GROUP BY 1, 2
)
SELECT c.cohort_id, lb.risk_label, coalesce(k.n, 0) AS n_students
FROM cohorts c CROSS JOIN labels lb LEFT JOIN counts k ON k.cohort_id = c.cohort_id AND k.risk_label = lb.risk_label"""

_COHORT_ROWS_CTE = """
crow AS (
  SELECT sc.*, s.cohort_id FROM scored sc JOIN students s ON sc.student_id = s.student_id WHERE s.cohort_id IS NOT NULL
)"""

COHORT_WEEKLY_ENGAGEMENT_SQL = f"""{SCORED_BASE},{_COHORT_ROWS_CTE},
agg AS (
  SELECT cohort_id, week_start, sum(login_count) AS logins, count(*) AS nrows,
    sum(CAST(round_even(total_time_min * 100.0::DOUBLE, 0) AS BIGINT)) AS minutes,
    sum(CAST(round_even(quiz_pass_rate * 10000.0::DOUBLE, 0) AS BIGINT)) AS pass, count(quiz_pass_rate) AS npass,
    quantile_cont(dropout_risk_score, 0.5) AS med
  FROM crow GROUP BY 1, 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY cohort_id ORDER BY week_start DESC) AS rk FROM agg)
SELECT cohort_id, week_start, {half_up_sql("logins", "nrows", 2)} AS avg_logins,
  {half_up_sql("minutes", "nrows * 100", 2)} AS avg_time_min,
  {half_up_sql("pass", "npass * 10000", 4)} AS avg_quiz_pass,
  {round_even_sql("med", 4)} AS dropout_risk_p50
FROM ranked WHERE rk <= 16"""


def _metrics(source: str, keys: str, with_count: bool) -> str:
    count = ", count(*) AS n_students" if with_count else ""
    return f"""
SELECT {keys},
  CAST(sum(CAST(login_count AS DECIMAL(30,0))) AS DOUBLE) / CAST(nullif(count(login_count), 0) AS DOUBLE) AS avg_logins,
  CAST(sum(CAST(total_time_min AS DECIMAL(30,2))) AS DOUBLE) / CAST(nullif(count(total_time_min), 0) AS DOUBLE) AS avg_time_min,
  CAST(sum(CAST(quiz_pass_rate AS DECIMAL(30,4))) AS DOUBLE) / CAST(nullif(count(quiz_pass_rate), 0) AS DOUBLE) AS avg_quiz_pass_rate,
  quantile_cont(dropout_risk_score, 0.5) AS dropout_risk_p50{count}
FROM {source} GROUP BY ALL"""


ENGAGEMENT_HISTORY_SQL = f"""{SCORED_BASE},
hist AS (SELECT week_start AS ds, * EXCLUDE (week_start) FROM scored)
{_metrics("hist", "ds", False)}"""

COHORT_SERIES_SQL = f"""{SCORED_BASE},{_COHORT_ROWS_CTE},
ser AS (SELECT week_start AS ds, * EXCLUDE (week_start) FROM crow WHERE dropout_risk_score IS NOT NULL)
{_metrics("ser", "cohort_id, ds", True)}"""

DROPOUT_BY_COHORT_SQL = """
WITH agg AS (
  SELECT c.name, count(*) AS total, count(*) FILTER (WHERE lower(trim(s.status)) = 'dropped_out') AS dropouts
  FROM students s JOIN cohorts c ON s.cohort_id = c.cohort_id GROUP BY c.name
),
pct AS (
  SELECT *, round_even((100.0::DOUBLE * CAST(dropouts AS DOUBLE) / CAST(total AS DOUBLE)) * 10.0::DOUBLE, 0) / 10.0::DOUBLE
    AS dropout_pct FROM agg
)
SELECT *, CAST(row_number() OVER (ORDER BY dropout_pct, name) AS INTEGER) AS row_num FROM pct"""

RISK_DISTRIBUTION_SQL = f"""WITH {LATEST_CTE},
labels(risk_label, pos) AS (VALUES ('critical', 1), ('high', 2), ('medium', 3), ('low', 4)),
counts AS (
  SELECT l.risk_label, count(*) AS n FROM students s JOIN latest l ON s.student_id = l.student_id
  WHERE l.risk_label IN ('low', 'medium', 'high', 'critical') GROUP BY 1
),
j AS (SELECT lb.risk_label, coalesce(counts.n, 0) AS n_students, lb.pos FROM labels lb LEFT JOIN counts USING (risk_label))
SELECT risk_label, n_students,
  CAST(n_students AS DOUBLE) / nullif(CAST(sum(n_students) OVER () AS DOUBLE), 0) AS share,
  CAST(pos AS INTEGER) AS row_num
FROM j"""

GLOBAL_KPIS_SQL = f"""{BASE},
{LATEST_CTE},
eng AS (
  SELECT student_id, arg_max({engagement_expr()}, week_start) AS es FROM weekly GROUP BY student_id
),
s AS (SELECT count(*) AS n_total, count(*) FILTER (WHERE lower(trim(status)) = 'dropped_out') AS n_dropout FROM students),
e AS (SELECT avg(es) AS avg_engagement FROM eng),
o AS (SELECT count(*) FILTER (WHERE resolved_at IS NULL) AS n_open_alerts FROM alerts),
l AS (
  SELECT count(*) FILTER (WHERE l.risk_label = 'critical') AS n_critical,
    count(*) FILTER (WHERE l.risk_label = 'high') AS n_high,
    count(*) FILTER (WHERE l.risk_label = 'medium') AS n_medium,
    count(*) FILTER (WHERE l.risk_label = 'low') AS n_low
  FROM students st JOIN latest l ON st.student_id = l.student_id
)
SELECT n_total, n_total - n_dropout AS n_active, n_dropout,
  CAST(n_dropout AS DOUBLE) / CAST(greatest(n_total, 1) AS DOUBLE) AS dropout_rate,
  avg_engagement, n_open_alerts, n_critical, n_high, n_medium, n_low
FROM s, e, o, l"""

LIST_STUDENTS_SQL = f"""WITH {LATEST_CTE},
j AS (
  SELECT s.student_id, s.cohort_id, s.first_name, s.last_name, s.email, s.age, s.status, s.enrollment_date,
    l.dropout_prob, l.risk_label, l.predicted_at, l.model_version
  FROM students s LEFT JOIN latest l ON s.student_id = l.student_id
  WHERE s.cohort_id = 1 AND l.risk_label = 'medium'
)
SELECT *, CAST(row_number() OVER (ORDER BY student_id) AS INTEGER) AS row_num, (SELECT count(*) FROM j) AS total
FROM j ORDER BY student_id LIMIT 50 OFFSET 0"""

LIST_PREDICTIONS_SQL = """
WITH m AS (
  SELECT prediction_id, student_id, model_version, CAST(dropout_prob AS DOUBLE) AS dropout_prob, risk_label, predicted_at
  FROM predictions WHERE risk_label = 'critical'
)
SELECT *, CAST(row_number() OVER (ORDER BY predicted_at DESC, prediction_id DESC) AS INTEGER) AS row_num,
  (SELECT count(*) FROM m) AS total
FROM m ORDER BY predicted_at DESC, prediction_id DESC LIMIT 100 OFFSET 20"""

TOP_AT_RISK_SQL = f"""WITH {LATEST_CTE},
j AS (
  SELECT s.cohort_id, s.student_id, s.first_name, s.last_name, l.dropout_prob, l.risk_label
  FROM students s JOIN latest l ON s.student_id = l.student_id
  WHERE s.cohort_id IS NOT NULL AND l.risk_label IN ('high', 'critical')
)
SELECT cohort_id, CAST(rk AS INTEGER) AS rank, student_id, first_name, last_name, dropout_prob, risk_label
FROM (SELECT *, row_number() OVER (PARTITION BY cohort_id ORDER BY dropout_prob DESC, student_id) AS rk FROM j)
WHERE rk <= 10"""

STUDENT_PROGRESS_SQL = f"""{BASE},
wk AS (
  SELECT student_id, week_start, {engagement_expr()} AS engagement_score, coalesce(avg_score, 0.0::DOUBLE) AS score,
    100.0::DOUBLE * coalesce(quiz_pass_rate, 0.0::DOUBLE) AS pass_pct, total_time_min
  FROM weekly
),
j AS (
  SELECT s.student_id, wk.week_start, wk.engagement_score, wk.score, wk.pass_pct, wk.total_time_min
  FROM students s LEFT JOIN wk ON s.student_id = wk.student_id
),
cur AS (SELECT student_id, arg_max(engagement_score, week_start) AS ce FROM wk GROUP BY student_id)
SELECT j.student_id, j.week_start,
  CASE WHEN j.week_start IS NOT NULL
    THEN CAST(row_number() OVER (PARTITION BY j.student_id ORDER BY j.week_start) AS INTEGER) END AS week_num,
  j.engagement_score, j.score, j.pass_pct, j.total_time_min, coalesce(cur.ce, 50.0::DOUBLE) AS current_engagement
FROM j LEFT JOIN cur ON j.student_id = cur.student_id"""

ENGAGEMENT_HEATMAP_SQL = f"""{BASE},
{LATEST_CTE},
chosen AS (
  SELECT s.student_id FROM students s JOIN latest l ON s.student_id = l.student_id
  WHERE l.dropout_prob IS NOT NULL ORDER BY l.dropout_prob DESC, s.student_id LIMIT 40
),
weeks AS (SELECT DISTINCT week_start FROM weekly ORDER BY week_start DESC LIMIT 8),
cells AS (
  SELECT student_id, week_start, {engagement_expr()} AS engagement_score FROM weekly
  WHERE student_id IN (SELECT student_id FROM chosen) AND week_start IN (SELECT week_start FROM weeks)
),
grid AS (SELECT * FROM (SELECT DISTINCT student_id FROM cells) CROSS JOIN (SELECT DISTINCT week_start FROM cells))
SELECT g.student_id, g.week_start, coalesce(c.engagement_score, 0.0::DOUBLE) AS engagement_score
FROM grid g LEFT JOIN cells c ON g.student_id = c.student_id AND g.week_start = c.week_start"""

MEAN_RISK_BY_ATTRIBUTE_SQL = f"""WITH {LATEST_CTE},
ov AS (SELECT s.gender, s.scholarship, l.dropout_prob FROM students s LEFT JOIN latest l ON s.student_id = l.student_id),
longer AS (
  SELECT 'gender' AS attribute, gender AS group_value, dropout_prob FROM ov
  UNION ALL
  SELECT 'scholarship', CASE WHEN scholarship THEN 'True' WHEN NOT scholarship THEN 'False' END, dropout_prob FROM ov
)
SELECT attribute, group_value,
  CAST(sum(CAST(dropout_prob AS DECIMAL(30,4))) AS DOUBLE) / CAST(nullif(count(dropout_prob), 0) AS DOUBLE) AS mean_prob,
  count(dropout_prob) AS n
FROM longer WHERE group_value IS NOT NULL GROUP BY 1, 2"""
