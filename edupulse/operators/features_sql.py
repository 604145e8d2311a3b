"""Reference SQL (DuckDB dialect) for the feature queries.

Each constant states, over the raw tables ``lms_events`` and ``students``,
what the Spark query of the same name returns. The test suite runs both and
compares them row by row.
"""

EVENT_TYPE_LIST = (
    "'login','logout','video_view','quiz_attempt','quiz_pass','quiz_fail','forum_post',"
    "'forum_reply','assignment_submit','assignment_late','resource_download',"
    "'live_session_join','live_session_leave'"
)

CLEAN_EVENTS_CTE = f"""
clean AS (
  SELECT DISTINCT ON (e.event_id)
    e.event_id, e.student_id, e.module_id, lower(trim(e.event_type)) AS event_type, e.event_ts,
    CAST(date_trunc('week', e.event_ts AT TIME ZONE 'UTC') AS DATE) AS week_start,
    e.duration_sec, CASE WHEN isnan(e.score) THEN NULL ELSE e.score END AS score,
    e.attempt_number, e.metadata, e.created_at
  FROM lms_events e
  WHERE e.student_id IS NOT NULL AND e.event_ts IS NOT NULL
    AND e.student_id IN (SELECT student_id FROM students)
    AND lower(trim(e.event_type)) IN ({EVENT_TYPE_LIST})
  ORDER BY e.event_id
)"""

WEEKLY_CTE = """
weekly AS (
  SELECT student_id, week_start,
    CAST(count(*) FILTER (WHERE event_type = 'login') AS INTEGER) AS login_count,
    coalesce(round_even((CAST(sum(duration_sec) FILTER (WHERE event_type = 'login') AS DOUBLE) / 60.0::DOUBLE) * 100.0::DOUBLE, 0) / 100.0::DOUBLE, 0.0::DOUBLE) AS total_time_min,
    CAST(count(*) FILTER (WHERE event_type = 'video_view') AS INTEGER) AS videos_watched,
    CAST(count(*) FILTER (WHERE event_type = 'quiz_attempt') AS INTEGER) AS quiz_attempts,
    round_even((CAST(count(*) FILTER (WHERE event_type = 'quiz_pass') AS DOUBLE)
      / CAST(nullif(count(*) FILTER (WHERE event_type = 'quiz_attempt'), 0) AS DOUBLE)) * 10000.0::DOUBLE, 0) / 10000.0::DOUBLE AS quiz_pass_rate,
    round_even((CAST(sum(CAST(score AS DECIMAL(14,2))) AS DOUBLE) / CAST(nullif(count(score), 0) AS DOUBLE)) * 100.0::DOUBLE, 0) / 100.0::DOUBLE AS avg_score,
    CAST(count(*) FILTER (WHERE event_type IN ('forum_post', 'forum_reply')) AS INTEGER) AS forum_posts,
    CAST(count(*) FILTER (WHERE event_type = 'assignment_submit') AS INTEGER) AS assignments_on_time,
    CAST(count(*) FILTER (WHERE event_type = 'assignment_late') AS INTEGER) AS assignments_late
  FROM clean
  GROUP BY student_id, week_start
)"""

ENGAGEMENT_EXPR = """round_even(least(greatest(
    coalesce(30.0::DOUBLE * least(greatest(CAST({p}login_count AS DOUBLE), 0.0::DOUBLE), 15.0::DOUBLE) / 15.0::DOUBLE, 0.0::DOUBLE)
  + coalesce(30.0::DOUBLE * least(greatest(CAST({p}total_time_min AS DOUBLE), 0.0::DOUBLE), 300.0::DOUBLE) / 300.0::DOUBLE, 0.0::DOUBLE)
  + coalesce(40.0::DOUBLE * least(greatest(CAST({p}quiz_pass_rate AS DOUBLE), 0.0::DOUBLE), 1.0::DOUBLE), 0.0::DOUBLE),
  0.0::DOUBLE), 100.0::DOUBLE) * 10.0::DOUBLE, 0) / 10.0::DOUBLE"""


def engagement_expr(prefix: str = "") -> str:
    return ENGAGEMENT_EXPR.format(p=prefix)


_W = "OVER (PARTITION BY student_id ORDER BY week_start{frame})"
_TREND = _W.format(frame=" ROWS BETWEEN 3 PRECEDING AND CURRENT ROW")
_LAG = _W.format(frame="")

FEATURES_CTE = f"""
rolled AS (
  SELECT w.*,
    avg(CAST(login_count AS DOUBLE)) {_TREND} AS login_count_trend4,
    avg(total_time_min) {_TREND} AS total_time_min_trend4,
    avg(quiz_pass_rate) {_TREND} AS quiz_pass_rate_trend4,
    avg(avg_score) {_TREND} AS avg_score_trend4,
    CAST(login_count AS DOUBLE) - CAST(lag(login_count) {_LAG} AS DOUBLE) AS login_count_delta,
    total_time_min - lag(total_time_min) {_LAG} AS total_time_min_delta,
    quiz_pass_rate - lag(quiz_pass_rate) {_LAG} AS quiz_pass_rate_delta,
    avg_score - lag(avg_score) {_LAG} AS avg_score_delta
  FROM weekly w
),
joined AS (
  SELECT r.*, s.cohort_id AS s_cohort_id, s.entry_grade AS s_entry_grade, s.has_job AS s_has_job,
    s.scholarship AS s_scholarship, s.distance_km AS s_distance_km, s.age AS s_age, s.gender AS s_gender,
    s.status AS s_status, s.dropout_date AS s_dropout_date
  FROM rolled r LEFT JOIN students s ON r.student_id = s.student_id
),
flag AS (SELECT max(CASE WHEN s_dropout_date IS NOT NULL THEN 1 ELSE 0 END) AS any_date FROM joined),
features AS (
  SELECT student_id, week_start, login_count, total_time_min, videos_watched, quiz_attempts, quiz_pass_rate,
    avg_score, forum_posts, assignments_on_time, assignments_late,
    login_count_trend4, total_time_min_trend4, quiz_pass_rate_trend4, avg_score_trend4,
    login_count_delta, total_time_min_delta, quiz_pass_rate_delta, avg_score_delta,
    CAST(coalesce(s_cohort_id, 1) AS INTEGER) AS cohort_id,
    coalesce(CAST(s_entry_grade AS DOUBLE), 12.0::DOUBLE) AS entry_grade,
    coalesce(CAST(s_has_job AS INTEGER), 0) AS has_job,
    coalesce(CAST(s_scholarship AS INTEGER), 0) AS scholarship,
    coalesce(CAST(s_distance_km AS DOUBLE), 0.0::DOUBLE) AS distance_km,
    CAST(coalesce(s_age, 23) AS INTEGER) AS age,
    s_gender AS gender, s_status AS status, s_dropout_date AS dropout_date,
    CASE WHEN (SELECT any_date FROM flag) = 1
      THEN CASE WHEN lower(trim(s_status)) = 'dropped_out' AND s_dropout_date >= week_start THEN 1 ELSE 0 END
      ELSE CASE WHEN lower(trim(s_status)) = 'dropped_out' THEN 1 ELSE 0 END END AS label_dropout,
    CASE lower(trim(s_gender)) WHEN 'm' THEN 0 WHEN 'f' THEN 1 WHEN 'other' THEN 2 ELSE -1 END AS gender_enc
  FROM joined
)"""

BASE = f"WITH {CLEAN_EVENTS_CTE},\n{WEEKLY_CTE}"
FEATURE_BASE = f"{BASE},\n{FEATURES_CTE}"

CLEAN_EVENTS_SQL = f"WITH {CLEAN_EVENTS_CTE} SELECT * FROM clean"

WEEKLY_FEATURES_SQL = f"{BASE} SELECT * FROM weekly"

FEATURE_TABLE_SQL = f"{FEATURE_BASE} SELECT * FROM features"

RECENT_WEEKS_SQL = f"""{BASE}
SELECT * FROM weekly WHERE week_start >= (SELECT max(week_start) FROM weekly) - INTERVAL 28 DAY"""

FEATURE_SUMMARY_SQL = f"""{FEATURE_BASE}
SELECT count(*) AS n_rows, count(DISTINCT student_id) AS n_students, count(DISTINCT week_start) AS n_weeks,
  avg(CAST(label_dropout AS DOUBLE)) AS positive_rate
FROM features"""

LATEST_FEATURES_SQL = f"""{FEATURE_BASE}
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY week_start DESC) AS rn FROM features
) WHERE rn = 1"""

ENGAGEMENT_SCORE_SQL = f"""{BASE}
SELECT student_id, week_start, {engagement_expr()} AS engagement_score FROM weekly"""

ENGAGEMENT_BAND_SQL = f"""{BASE},
scored AS (SELECT student_id, week_start, {engagement_expr()} AS engagement_score FROM weekly)
SELECT student_id, week_start, engagement_score,
  CASE WHEN engagement_score < 30 THEN 0 WHEN engagement_score < 55 THEN 30
       WHEN engagement_score < 75 THEN 55 ELSE 75 END AS band_lower,
  CASE WHEN engagement_score < 30 THEN '#dc3545' WHEN engagement_score < 55 THEN '#fd7e14'
       WHEN engagement_score < 75 THEN '#ffc107' ELSE '#28a745' END AS band_color
FROM scored"""

LAST_KNOWN_VALUES_SQL = f"""{BASE},
scored AS (SELECT *, {engagement_expr()} AS engagement_score FROM weekly)
SELECT student_id,
  arg_max(login_count, week_start) FILTER (WHERE login_count IS NOT NULL) AS login_count,
  arg_max(total_time_min, week_start) FILTER (WHERE total_time_min IS NOT NULL) AS total_time_min,
  arg_max(videos_watched, week_start) FILTER (WHERE videos_watched IS NOT NULL) AS videos_watched,
  arg_max(quiz_attempts, week_start) FILTER (WHERE quiz_attempts IS NOT NULL) AS quiz_attempts,
  arg_max(quiz_pass_rate, week_start) FILTER (WHERE quiz_pass_rate IS NOT NULL) AS quiz_pass_rate,
  arg_max(avg_score, week_start) FILTER (WHERE avg_score IS NOT NULL) AS avg_score,
  arg_max(forum_posts, week_start) FILTER (WHERE forum_posts IS NOT NULL) AS forum_posts,
  arg_max(assignments_on_time, week_start) FILTER (WHERE assignments_on_time IS NOT NULL) AS assignments_on_time,
  arg_max(assignments_late, week_start) FILTER (WHERE assignments_late IS NOT NULL) AS assignments_late,
  arg_max(engagement_score, week_start) FILTER (WHERE engagement_score IS NOT NULL) AS engagement_score
FROM scored GROUP BY student_id"""

LEAST_ENGAGED_LATEST_WEEK_SQL = f"""{FEATURE_BASE},
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY week_start DESC) AS rn FROM features
  ) WHERE rn = 1
),
scored AS (
  SELECT student_id, week_start, {engagement_expr()} AS engagement_score,
    login_count_trend4, total_time_min_trend4, quiz_pass_rate_trend4, avg_score_trend4,
    login_count_delta, total_time_min_delta, quiz_pass_rate_delta, avg_score_delta
  FROM latest
)
SELECT *, CAST(row_number() OVER (ORDER BY engagement_score, student_id) AS INTEGER) AS rank FROM scored"""
