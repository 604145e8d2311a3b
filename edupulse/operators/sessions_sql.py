"""Reference SQL (DuckDB dialect) for study sessions and shared accounts."""

from edupulse.operators.features_sql import CLEAN_EVENTS_CTE

STUDY_SESSIONS_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
e AS (
  SELECT student_id, event_id, event_ts, event_ts + to_seconds(CASE WHEN duration_sec BETWEEN 0 AND 86400 THEN duration_sec ELSE 0 END) AS end_ts FROM clean
), b AS (
  SELECT *, max(end_ts) OVER (PARTITION BY student_id ORDER BY event_ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until FROM e
), n AS (
  SELECT *, count(*) FILTER (WHERE busy_until IS NULL OR event_ts > busy_until + INTERVAL 30 MINUTE) OVER (PARTITION BY student_id ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS session_no
  FROM b
)
SELECT student_id, min(event_ts) AS session_start, max(end_ts) AS session_end, count(*) AS n_events,
  (epoch_us(max(end_ts)) - epoch_us(min(event_ts))) / 60e6 AS minutes
FROM n GROUP BY student_id, session_no"""

SHARED_ACCOUNTS_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
s AS (SELECT student_id, epoch_us(event_ts) AS a, epoch_us(event_ts) + CAST(duration_sec AS BIGINT) * 1000000 AS b FROM clean WHERE event_type = 'login' AND duration_sec BETWEEN 1 AND 86400),
c AS (
  SELECT student_id, moment, sum(change) AS change
  FROM (SELECT student_id, a AS moment, 1 AS change FROM s UNION ALL SELECT student_id, b, -1 FROM s) GROUP BY student_id, moment
), o AS (
  SELECT student_id, sum(change) OVER w AS open, lead(moment) OVER w - moment AS length FROM c WINDOW w AS (PARTITION BY student_id ORDER BY moment)
)
SELECT student_id, CAST(max(open) AS INTEGER) AS peak_sessions, sum(length) FILTER (WHERE open >= 1) / 60e6 AS open_min,
  sum(length) FILTER (WHERE open >= 2) / 60e6 AS overlap_min,
  sum(length) FILTER (WHERE open >= 2) / CAST(sum(length) FILTER (WHERE open >= 1) AS DOUBLE) AS overlap_share
FROM o GROUP BY student_id HAVING max(open) >= 2"""
