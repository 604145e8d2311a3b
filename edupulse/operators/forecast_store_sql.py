"""Reference SQL (DuckDB dialect) for the forecast store queries."""

from edupulse.operators.reports_sql import SCORED_BASE, _COHORT_ROWS_CTE, _metrics

FORECAST_STORE_CTE = """
carried AS (SELECT cohort_id, run_id, max(created_at) AS created_at FROM forecast_runs GROUP BY 1, 2),
winner AS (
  SELECT cohort_id, run_id FROM (
    SELECT *, row_number() OVER (PARTITION BY cohort_id ORDER BY created_at DESC, run_id DESC) AS rn FROM carried
  ) WHERE rn = 1
),
store AS (
  SELECT cohort_id, cohort_name, metric, ds, yhat, yhat_lower, yhat_upper, is_future, created_at, run_id FROM (
    SELECT r.*, row_number() OVER (PARTITION BY r.cohort_id, r.metric, r.ds ORDER BY r.created_at) AS dup
    FROM forecast_runs r JOIN winner w ON r.cohort_id = w.cohort_id AND r.run_id = w.run_id
  ) WHERE dup = 1
)"""

REPLACE_COHORT_FORECASTS_SQL = f"WITH {FORECAST_STORE_CTE} SELECT * FROM store"

LIST_FORECASTS_SQL = f"""WITH {FORECAST_STORE_CTE}
SELECT cohort_id, cohort_name, metric, ds, yhat, yhat_lower, yhat_upper, is_future,
  CAST(row_number() OVER (ORDER BY cohort_id, metric, ds) AS INTEGER) AS row_num
FROM store WHERE is_future"""

FORECAST_TIMELINE_SQL = f"""{SCORED_BASE},{_COHORT_ROWS_CTE},{FORECAST_STORE_CTE},
ser AS (SELECT week_start AS ds, * EXCLUDE (week_start) FROM crow),
series AS ({_metrics("ser", "cohort_id, ds", True)}),
hist AS (
  UNPIVOT (SELECT cohort_id, ds, avg_logins, avg_time_min, avg_quiz_pass_rate, dropout_risk_p50 FROM series)
  ON avg_logins, avg_time_min, avg_quiz_pass_rate, dropout_risk_p50 INTO NAME metric VALUE y
)
SELECT CAST(cohort_id AS INTEGER) AS cohort_id, metric, ds, 'history' AS kind, CAST(y AS DOUBLE) AS y,
  NULL::DOUBLE AS lower, NULL::DOUBLE AS upper
FROM hist WHERE y IS NOT NULL
UNION ALL
SELECT cohort_id, metric, ds, 'forecast', yhat, yhat_lower, yhat_upper FROM store WHERE is_future"""
