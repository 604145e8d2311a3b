"""Reference SQL (DuckDB dialect) for the outside-source queries."""

_ROLL = "OVER (PARTITION BY student_id ORDER BY week_start{f})"
_T4 = _ROLL.format(f=" ROWS BETWEEN 3 PRECEDING AND CURRENT ROW")
_LAG = _ROLL.format(f="")


def _week(day: str) -> str:
    return f"(DATE '2020-02-03' + CAST(7 * greatest(0, floor(coalesce(CAST({day} AS DOUBLE), 0) / 7)) AS INTEGER))"


def _num(text: str) -> str:
    return f"coalesce(TRY_CAST({text} AS DOUBLE), 0.0)"


def _re(x: str, digits: int) -> str:
    s = float(10 ** digits)
    return f"(round_even(({x}) * {s}::DOUBLE, 0) / {s}::DOUBLE)"


def feature_table_sql(panel: str, students: str) -> str:
    """Feature table over a weekly panel CTE ``panel`` and a student CTE ``students``."""
    return f"""
rolled AS (
  SELECT p.*,
    avg(CAST(login_count AS DOUBLE)) {_T4} AS login_count_trend4,
    avg(total_time_min) {_T4} AS total_time_min_trend4,
    avg(quiz_pass_rate) {_T4} AS quiz_pass_rate_trend4,
    avg(avg_score) {_T4} AS avg_score_trend4,
    CAST(login_count AS DOUBLE) - CAST(lag(login_count) {_LAG} AS DOUBLE) AS login_count_delta,
    total_time_min - lag(total_time_min) {_LAG} AS total_time_min_delta,
    quiz_pass_rate - lag(quiz_pass_rate) {_LAG} AS quiz_pass_rate_delta,
    avg_score - lag(avg_score) {_LAG} AS avg_score_delta
  FROM {panel} p
)
SELECT r.student_id, r.week_start, r.login_count, r.total_time_min, r.videos_watched, r.quiz_attempts,
  r.quiz_pass_rate, r.avg_score, r.forum_posts, r.assignments_on_time, r.assignments_late,
  r.login_count_trend4, r.total_time_min_trend4, r.quiz_pass_rate_trend4, r.avg_score_trend4,
  r.login_count_delta, r.total_time_min_delta, r.quiz_pass_rate_delta, r.avg_score_delta,
  CAST(coalesce(s.cohort_id, 1) AS INTEGER) AS cohort_id, coalesce(s.entry_grade, 12.0) AS entry_grade,
  coalesce(CAST(s.has_job AS INTEGER), 0) AS has_job, coalesce(CAST(s.scholarship AS INTEGER), 0) AS scholarship,
  0.0::DOUBLE AS distance_km, CAST(coalesce(s.age, 23) AS INTEGER) AS age, s.gender, s.status,
  NULL::DATE AS dropout_date, r.label_dropout,
  CASE s.gender WHEN 'M' THEN 0 WHEN 'F' THEN 1 WHEN 'Other' THEN 2 ELSE -1 END AS gender_enc
FROM rolled r LEFT JOIN {students} s ON r.student_id = s.student_id"""


OULAD_FIRST_CTE = """
reg AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id_student ORDER BY line_no) AS rn FROM oulad_info
  ) WHERE rn = 1
)"""

OULAD_STUDENTS_CTE = f"""{OULAD_FIRST_CTE},
pres AS (SELECT code_presentation, row_number() OVER (ORDER BY code_presentation) - 1 AS i
         FROM (SELECT DISTINCT code_presentation FROM reg)),
ostudents AS (
  SELECT id_student AS student_id, CAST(p.i % 4 + 1 AS INTEGER) AS cohort_id,
    CASE WHEN gender IN ('M', 'F') THEN gender ELSE 'Other' END AS gender,
    CASE age_band WHEN '0-35' THEN 25 WHEN '35-55' THEN 45 WHEN '55<=' THEN 60 ELSE 28 END AS age,
    false AS scholarship, coalesce(disability = 'Y', false) AS has_job,
    CAST(least(greatest(14 - coalesce(num_of_prev_attempts, 0), 8), 20) AS DOUBLE) AS entry_grade,
    CASE WHEN final_result IN ('Withdrawn', 'Fail') THEN 'dropped_out'
         WHEN final_result IN ('Pass', 'Distinction') THEN 'graduated' ELSE 'enrolled' END AS status,
    CASE WHEN final_result IN ('Withdrawn', 'Fail') THEN 1 ELSE 0 END AS label_dropout
  FROM reg JOIN pres p USING (code_presentation)
)"""

OULAD_STUDENTS_SQL = f"WITH {OULAD_STUDENTS_CTE} SELECT * FROM ostudents"

OULAD_CLICK_WEEKS_CTE = f"""
clicks AS (
  SELECT id_student AS student_id, {_week("date")} AS week_start,
    CAST(least(count(sum_click), 15) AS INTEGER) AS login_count,
    {_re("least(greatest(CAST(coalesce(sum(sum_click), 0) AS DOUBLE) / 2.0, 0.0), 600.0)", 1)} AS total_time_min,
    CAST({_re("least(greatest(CAST(coalesce(sum(sum_click), 0) AS DOUBLE) / 20.0, 0.0), 20.0)", 0)} AS INTEGER)
      AS videos_watched
  FROM oulad_vle GROUP BY 1, 2
)"""

OULAD_CLICK_WEEKS_SQL = f"WITH {OULAD_CLICK_WEEKS_CTE} SELECT * FROM clicks"

OULAD_ASSESSMENT_WEEKS_CTE = f"""
subs AS (
  SELECT s.id_student AS student_id, {_week(_num("a.date"))} AS week_start, {_num("s.score")} AS score
  FROM oulad_submissions s LEFT JOIN oulad_assessments a ON s.id_assessment = a.id_assessment
),
tests AS (
  SELECT student_id, week_start, CAST(count(*) AS INTEGER) AS quiz_attempts, avg(score) AS avg_score,
    {_re("CAST(count(*) FILTER (WHERE score >= 40) AS DOUBLE) / CAST(count(*) AS DOUBLE)", 4)} AS quiz_pass_rate
  FROM subs GROUP BY 1, 2
)"""

OULAD_ASSESSMENT_WEEKS_SQL = f"WITH {OULAD_ASSESSMENT_WEEKS_CTE} SELECT * FROM tests"

OULAD_WEEKLY_CTE = f"""{OULAD_FIRST_CTE},{OULAD_CLICK_WEEKS_CTE},{OULAD_ASSESSMENT_WEEKS_CTE},
panel AS (
  SELECT c.student_id, c.week_start, c.login_count, c.total_time_min, c.videos_watched,
    coalesce(t.quiz_attempts, 0) AS quiz_attempts, t.quiz_pass_rate, t.avg_score,
    0 AS forum_posts, 0 AS assignments_on_time, 0 AS assignments_late,
    CASE WHEN r.final_result IN ('Withdrawn', 'Fail') THEN 1 ELSE 0 END AS label_dropout
  FROM clicks c LEFT JOIN tests t USING (student_id, week_start) LEFT JOIN reg r ON r.id_student = c.student_id
)"""

OULAD_WEEKLY_SQL = f"WITH {OULAD_WEEKLY_CTE} SELECT * FROM panel"

LOAD_OULAD_SOURCE_SQL = f"""WITH {OULAD_WEEKLY_CTE},
{OULAD_STUDENTS_CTE.replace(OULAD_FIRST_CTE + ",", "", 1)},
{feature_table_sql("panel", "ostudents")}"""

UCI_STUDENTS_CTE = """
numbered AS (SELECT *, row_number() OVER (ORDER BY record_no) AS student_id FROM uci_records),
courses AS (SELECT course, row_number() OVER (ORDER BY course) - 1 AS i, count(*) OVER () AS n
            FROM (SELECT DISTINCT course FROM numbered)),
ustudents AS (
  SELECT student_id, record_no, CAST(floor(4 * c.i / c.n) + 1 AS INTEGER) AS cohort_id,
    CASE gender WHEN 1 THEN 'M' WHEN 0 THEN 'F' ELSE 'Other' END AS gender,
    age_at_enrollment AS age, coalesce(scholarship_holder = 1, false) AS scholarship,
    coalesce(daytime_evening_attendance = 0, false) AS has_job,
    round_even(least(greatest(admission_grade / 10.0, 0.0), 20.0) * 100.0, 0) / 100.0 AS entry_grade,
    CASE target WHEN 'Dropout' THEN 'dropped_out' WHEN 'Graduate' THEN 'graduated' ELSE 'enrolled' END AS status,
    CASE WHEN target = 'Dropout' THEN 1 ELSE 0 END AS label_dropout
  FROM numbered JOIN courses c USING (course)
)"""

UCI_STUDENTS_SQL = f"WITH {UCI_STUDENTS_CTE} SELECT * FROM ustudents"


def _semester_sql(sem: str, week: str) -> str:
    g = f"coalesce(cu_{sem}_sem_grade, 0.0)"
    a = f"coalesce(cu_{sem}_sem_approved, 0)"
    e = f"(CASE WHEN coalesce(cu_{sem}_sem_enrolled, 0) = 0 THEN 1 ELSE cu_{sem}_sem_enrolled END)"
    v = f"coalesce(cu_{sem}_sem_evaluations, 0)"
    lc = f"least({v}, 15)"
    return f"""
  SELECT student_id, DATE '{week}' AS week_start, CAST({lc} AS INTEGER) AS login_count,
    CAST(45 * {lc} AS DOUBLE) AS total_time_min, CAST(floor(0.4 * {lc}) AS INTEGER) AS videos_watched,
    CAST({v} AS INTEGER) AS quiz_attempts,
    {_re(f"least(greatest(CAST({a} AS DOUBLE) / CAST({e} AS DOUBLE), 0.0), 1.0)", 4)} AS quiz_pass_rate,
    {_re(f"least(greatest(5.0 * {g}, 0.0), 100.0)", 2)} AS avg_score,
    0 AS forum_posts, CAST({a} AS INTEGER) AS assignments_on_time,
    CAST(greatest({e} - {a}, 0) AS INTEGER) AS assignments_late,
    CASE WHEN target = 'Dropout' THEN 1 ELSE 0 END AS label_dropout
  FROM numbered"""


UCI_WEEKLY_CTE = f"""
numbered AS (SELECT *, row_number() OVER (ORDER BY record_no) AS student_id FROM uci_records),
uweekly AS ({_semester_sql("1st", "2022-12-26")} UNION ALL {_semester_sql("2nd", "2023-04-17")})"""

UCI_WEEKLY_SQL = f"WITH {UCI_WEEKLY_CTE} SELECT * FROM uweekly"

LOAD_UCI_SOURCE_SQL = f"""WITH {UCI_STUDENTS_CTE},
uweekly AS ({_semester_sql("1st", "2022-12-26")} UNION ALL {_semester_sql("2nd", "2023-04-17")}),
{feature_table_sql("uweekly", "ustudents")}"""


def _repeat(event: str, count: str, duration: str, score: str) -> str:
    return f"""
  SELECT student_id, '{event}' AS event_type, CAST(week_start AS TIMESTAMP) AS event_ts,
    CAST({duration} AS INTEGER) AS duration_sec, CAST({score} AS DOUBLE) AS score, week_start
  FROM uweekly, range(greatest(coalesce({count}, 0), 0))"""


_QS = "CASE WHEN avg_score = 0 THEN 60.0 ELSE avg_score END"
_PASSED = "least(greatest(CAST(floor(coalesce(quiz_attempts, 0) * coalesce(quiz_pass_rate, 0.0)) AS INTEGER), 0), coalesce(quiz_attempts, 0))"

EXPAND_WEEKLY_TO_EVENTS_SQL = f"""WITH {UCI_WEEKLY_CTE}
{_repeat("login", "login_count", "2700", "NULL")}
UNION ALL {_repeat("video_view", "videos_watched", "900", "NULL")}
UNION ALL {_repeat("quiz_attempt", "quiz_attempts", "600", _QS)}
UNION ALL {_repeat("quiz_pass", _PASSED, "NULL", _QS)}
UNION ALL {_repeat("quiz_fail", f"coalesce(quiz_attempts, 0) - {_PASSED}", "NULL", _QS)}
UNION ALL {_repeat("assignment_submit", "assignments_on_time", "NULL", "CASE WHEN avg_score = 0 THEN 65.0 ELSE avg_score END")}
UNION ALL {_repeat("assignment_late", "assignments_late", "NULL", "CASE WHEN avg_score = 0 THEN 50.0 ELSE avg_score END")}"""
