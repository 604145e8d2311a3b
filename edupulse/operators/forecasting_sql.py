"""Reference SQL (DuckDB dialect) for the forecast input series."""

from edupulse.operators.reports_sql import SCORED_BASE, _COHORT_ROWS_CTE, _metrics

PREPARE_SERIES_SQL = f"""{SCORED_BASE},{_COHORT_ROWS_CTE},
ser AS (SELECT week_start AS ds, * EXCLUDE (week_start) FROM crow),
series AS ({_metrics("ser", "cohort_id, ds", True)}),
kept AS (SELECT * FROM series WHERE cohort_id IN (SELECT cohort_id FROM series GROUP BY 1 HAVING count(*) >= 8)),
pts AS (
  UNPIVOT (SELECT cohort_id, ds, avg_logins, avg_time_min, avg_quiz_pass_rate, dropout_risk_p50 FROM kept)
  ON avg_logins, avg_time_min, avg_quiz_pass_rate, dropout_risk_p50 INTO NAME metric VALUE y
)
SELECT CAST(cohort_id AS INTEGER) AS cohort_id, metric, ds, CAST(y AS DOUBLE) AS y FROM (
  SELECT *, count(*) OVER (PARTITION BY cohort_id, metric) AS n FROM pts WHERE y IS NOT NULL AND y > 0
) WHERE n >= 6"""
