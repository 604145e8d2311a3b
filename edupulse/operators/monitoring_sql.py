"""Reference SQL (DuckDB dialect) for score evaluation, drift and fairness."""

from edupulse.operators.features_sql import FEATURE_BASE
from edupulse.operators.reports_sql import LATEST_CTE
from edupulse.schemas import DRIFT_FEATURES

PAIRS_CTE = f"""{LATEST_CTE},
pairs AS (
  SELECT CASE WHEN lower(trim(s.status)) = 'dropped_out' THEN 1 ELSE 0 END AS label, l.dropout_prob AS score
  FROM students s JOIN latest l ON s.student_id = l.student_id
),
by_s AS (SELECT score, sum(label) AS pos, count(*) - sum(label) AS neg FROM pairs GROUP BY score),
cum AS (
  SELECT score AS threshold, pos, neg,
    sum(pos) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
    sum(neg) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp
  FROM by_s
),
tot AS (SELECT coalesce(sum(label), 0) AS p, count(*) - coalesce(sum(label), 0) AS n FROM pairs),
curve AS (
  SELECT threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
    CAST(tp AS DOUBLE) / CAST(tp + fp AS DOUBLE) AS precision,
    CASE WHEN (SELECT p FROM tot) > 0 THEN CAST(tp AS DOUBLE) / CAST((SELECT p FROM tot) AS DOUBLE) END AS recall
  FROM cum
)"""

PRECISION_RECALL_CURVE_SQL = f"WITH {PAIRS_CTE} SELECT * FROM curve"

_BEST = """
best AS (
  SELECT
    coalesce(min(threshold) FILTER (WHERE precision >= 0.5), 0.5::DOUBLE) AS threshold,
    CASE WHEN count(*) FILTER (WHERE precision >= 0.5) > 0
      THEN arg_min(recall, threshold) FILTER (WHERE precision >= 0.5) ELSE max(recall) END AS recall,
    count(*) FILTER (WHERE precision >= 0.5) > 0 AS found
  FROM curve
)"""

BEST_THRESHOLD_SQL = f"WITH {PAIRS_CTE},{_BEST} SELECT * FROM best"

_AUC = """
auc AS (
  SELECT CASE WHEN (SELECT p FROM tot) > 0 AND (SELECT n FROM tot) > 0 THEN
    CAST(sum(pos * (2 * ((SELECT n FROM tot) - fp) + neg)) AS DOUBLE)
      / (2.0::DOUBLE * CAST((SELECT p FROM tot) AS DOUBLE) * CAST((SELECT n FROM tot) AS DOUBLE)) END AS roc_auc,
    CAST((SELECT p FROM tot) AS BIGINT) AS n_pos, CAST((SELECT n FROM tot) AS BIGINT) AS n_neg
  FROM cum
),
ap AS (
  SELECT CASE WHEN sum(pos) > 0 THEN sum(CAST(pos AS DOUBLE) * CAST(tp AS DOUBLE) / CAST(tp + fp AS DOUBLE))
    / CAST(sum(pos) AS DOUBLE) END AS pr_auc
  FROM cum
)"""

ROC_AUC_SQL = f"WITH {PAIRS_CTE},{_AUC} SELECT * FROM auc"

AVERAGE_PRECISION_SQL = f"WITH {PAIRS_CTE},{_AUC} SELECT * FROM ap"


def _r4(x: str) -> str:
    return f"round_even(({x}) * 10000.0::DOUBLE, 0) / 10000.0::DOUBLE"


CLASSIFICATION_REPORT_SQL = f"""WITH {PAIRS_CTE},{_BEST},{_AUC},
conf AS (
  SELECT (SELECT threshold FROM best) AS threshold,
    count(*) FILTER (WHERE score >= (SELECT threshold FROM best) AND label = 1) AS tp,
    count(*) FILTER (WHERE score >= (SELECT threshold FROM best) AND label = 0) AS fp,
    count(*) FILTER (WHERE score < (SELECT threshold FROM best) AND label = 0) AS tn,
    count(*) FILTER (WHERE score < (SELECT threshold FROM best) AND label = 1) AS fn
  FROM pairs
),
rates AS (
  SELECT *, coalesce(CAST(tp AS DOUBLE) / nullif(CAST(tp + fp AS DOUBLE), 0), 0.0::DOUBLE) AS pr,
    coalesce(CAST(tp AS DOUBLE) / nullif(CAST(tp + fn AS DOUBLE), 0), 0.0::DOUBLE) AS rc
  FROM conf
)
SELECT threshold, tp, fp, tn, fn, {_r4("pr")} AS precision, {_r4("rc")} AS recall,
  {_r4("CASE WHEN pr + rc > 0 THEN 2.0::DOUBLE * pr * rc / (pr + rc) ELSE 0.0::DOUBLE END")} AS f1,
  {_r4("CAST(tn AS DOUBLE) / CAST(greatest(tn + fp, 1) AS DOUBLE)")} AS specificity,
  {_r4("(SELECT roc_auc FROM auc)")} AS roc_auc, {_r4("(SELECT pr_auc FROM ap)")} AS pr_auc
FROM rates"""

_FEATS = ", ".join(DRIFT_FEATURES)
_FEATS_D = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in DRIFT_FEATURES)
_NAMES = ", ".join(f"('{c}', {i})" for i, c in enumerate(DRIFT_FEATURES))

DRIFT_CTE = f"""{FEATURE_BASE},
base_weeks AS (SELECT DISTINCT week_start FROM features ORDER BY week_start LIMIT 8),
ref AS (
  SELECT f.* FROM features f
  WHERE f.week_start IN (SELECT week_start FROM base_weeks) AND f.student_id IN (SELECT student_id FROM students)
),
cur AS (
  SELECT f.* FROM features f
  WHERE f.week_start = (SELECT max(week_start) FROM features) AND f.student_id IN (SELECT student_id FROM students)
),
ref_long AS (UNPIVOT (SELECT {_FEATS_D} FROM ref) ON {_FEATS} INTO NAME feature VALUE value),
cur_long AS (UNPIVOT (SELECT {_FEATS_D} FROM cur) ON {_FEATS} INTO NAME feature VALUE value),
cnt AS (
  SELECT feature, value, sum(r) AS n_ref, sum(c) AS n_cur FROM (
    SELECT feature, value, 1 AS r, 0 AS c FROM ref_long UNION ALL SELECT feature, value, 0, 1 FROM cur_long
  ) GROUP BY 1, 2
),
cumd AS (
  SELECT feature, value,
    sum(n_ref) OVER (PARTITION BY feature ORDER BY value ROWS UNBOUNDED PRECEDING) AS cr,
    sum(n_cur) OVER (PARTITION BY feature ORDER BY value ROWS UNBOUNDED PRECEDING) AS cc,
    sum(n_ref) OVER (PARTITION BY feature) AS tr, sum(n_cur) OVER (PARTITION BY feature) AS tc
  FROM cnt
),
dd AS (
  SELECT feature, max(abs(CAST(cr AS DOUBLE) / CAST(tr AS DOUBLE) - CAST(cc AS DOUBLE) / CAST(tc AS DOUBLE))) AS d,
    max(tr) AS n_ref, max(tc) AS n_cur
  FROM cumd GROUP BY feature
),
names(feature, position) AS (VALUES {_NAMES}),
lam AS (
  SELECT n.feature, n.position, CAST(coalesce(dd.n_ref, 0) AS BIGINT) AS n_ref, CAST(coalesce(dd.n_cur, 0) AS BIGINT) AS n_cur,
    dd.d, dd.d * sqrt(CAST(dd.n_ref AS DOUBLE) * CAST(dd.n_cur AS DOUBLE) / CAST(dd.n_ref + dd.n_cur AS DOUBLE)) AS l
  FROM names n LEFT JOIN dd ON n.feature = dd.feature
),
small AS (
  SELECT feature, 1.0 - sqrt(2 * pi()) / l * sum(exp(-((2 * k - 1) ^ 2) * pi() ^ 2 / 8.0 / (l * l))) AS p
  FROM lam, range(1, 12) t(k) WHERE l > 0 AND l < 1 GROUP BY feature, l
),
large AS (
  SELECT feature, 2.0 * sum(((-1) ^ (k - 1)) * exp(-2.0 * k * k * l * l)) AS p
  FROM lam, range(1, 101) t(k) WHERE l >= 1 GROUP BY feature, l
),
drift AS (
  SELECT lam.feature, lam.position, lam.n_ref, lam.n_cur,
    CASE WHEN lam.n_ref >= 5 AND lam.n_cur >= 5 THEN round_even(lam.d * 10000.0::DOUBLE, 0) / 10000.0::DOUBLE ELSE 0.0::DOUBLE END AS drift_score,
    CASE WHEN lam.n_ref >= 5 AND lam.n_cur >= 5 THEN
      least(greatest(CASE WHEN lam.l <= 0 THEN 1.0 ELSE coalesce(small.p, large.p) END, 0.0), 1.0) END AS p_value
  FROM lam LEFT JOIN small ON lam.feature = small.feature LEFT JOIN large ON lam.feature = large.feature
)"""

DRIFT_BASELINE_SQL = f"""{FEATURE_BASE},
base_weeks AS (SELECT DISTINCT week_start FROM features ORDER BY week_start LIMIT 8)
SELECT f.student_id, f.week_start, s.cohort_id, {", ".join("f." + c for c in DRIFT_FEATURES)}
FROM features f JOIN students s ON f.student_id = s.student_id
WHERE f.week_start IN (SELECT week_start FROM base_weeks)"""

KS_DRIFT_SQL = f"""{DRIFT_CTE}
SELECT feature, n_ref, n_cur, drift_score, p_value, coalesce(p_value < 0.05, false) AS drift_detected FROM drift"""

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in DRIFT_FEATURES)

COLUMN_DRIFT_SQL = f"""{DRIFT_CTE},
ref_rows AS (SELECT {_FEATS_D} FROM ref WHERE {_COMPLETE}),
cur_rows AS (SELECT {_FEATS_D} FROM cur WHERE {_COMPLETE}),
sizes AS (SELECT (SELECT count(*) FROM ref_rows) AS n_ref, (SELECT count(*) FROM cur_rows) AS n_cur),
ref_values AS (UNPIVOT (SELECT * FROM ref_rows) ON {_FEATS} INTO NAME feature VALUE value),
cur_values AS (UNPIVOT (SELECT * FROM cur_rows) ON {_FEATS} INTO NAME feature VALUE value),
points AS (
  SELECT feature, value, sum(r) AS r, sum(c) AS c FROM (
    SELECT feature, value, 1 AS r, 0 AS c FROM ref_values UNION ALL SELECT feature, value, 0, 1 FROM cur_values
  ) GROUP BY 1, 2
),
steps AS (
  SELECT feature, lead(value) OVER w - value AS width,
    abs(CAST(sum(r) OVER w AS DOUBLE) / (SELECT n_ref FROM sizes) - CAST(sum(c) OVER w AS DOUBLE) / (SELECT n_cur FROM sizes)) AS gap
  FROM points WINDOW w AS (PARTITION BY feature ORDER BY value)
),
areas AS (SELECT feature, sum(gap * width) AS area FROM steps GROUP BY feature),
spread AS (SELECT feature, stddev_pop(value) AS std FROM ref_values GROUP BY feature),
scores AS (
  SELECT n.feature, z.n_ref, z.n_cur,
    CASE WHEN z.n_ref > 0 AND z.n_cur > 0 THEN
      round_even(coalesce(a.area, 0) / greatest(s.std, 0.001::DOUBLE) * 10000.0::DOUBLE, 0) / 10000.0::DOUBLE END AS drift_score
  FROM names n CROSS JOIN sizes z LEFT JOIN areas a ON a.feature = n.feature LEFT JOIN spread s ON s.feature = n.feature
)
SELECT *, coalesce(drift_score >= 0.1, false) AS drift_detected, coalesce(drift_score > 0.15, false) AS alerted FROM scores"""

DRIFT_REPORT_SQL = f"""{DRIFT_CTE},
flagged AS (SELECT *, coalesce(p_value < 0.05, false) AS detected FROM drift)
SELECT strftime((SELECT max(week_start) FROM cur), '%G-W%V') AS week_label, CAST(17 AS INTEGER) AS n_features,
  CAST(count(*) FILTER (WHERE detected) AS INTEGER) AS n_drifted,
  round_even((100.0::DOUBLE * CAST(count(*) FILTER (WHERE detected) AS DOUBLE) / 17.0::DOUBLE) * 10.0::DOUBLE, 0) / 10.0::DOUBLE AS pct_drifted,
  round_even(avg(drift_score) * 10000.0::DOUBLE, 0) / 10000.0::DOUBLE AS avg_score,
  coalesce(list(feature ORDER BY position) FILTER (WHERE detected), []) AS drifted,
  coalesce(list(feature ORDER BY position) FILTER (WHERE drift_score > 0.15), []) AS alerted
FROM flagged
HAVING (SELECT count(*) FROM ref) > 0 AND (SELECT count(*) FROM cur) > 0"""

FAIRNESS_INPUT_CTE = f"""{FEATURE_BASE},
newest AS (SELECT student_id, max(predicted_at) AS m FROM predictions GROUP BY 1),
fi AS (
  SELECT p.prediction_id, p.student_id, CAST(p.dropout_prob AS DOUBLE) AS dropout_prob, p.risk_label,
    f.label_dropout, f.week_start, s.gender, s.age, s.scholarship, s.has_job
  FROM predictions p JOIN newest n ON p.student_id = n.student_id AND p.predicted_at = n.m
  JOIN features f ON f.student_id = p.student_id AND f.week_start = DATE '2025-03-03'
  JOIN students s ON s.student_id = p.student_id
)"""

FAIRNESS_INPUT_SQL = f"{FAIRNESS_INPUT_CTE} SELECT * FROM fi"

_GROUPS = f"""
longer AS (
  SELECT 'gender' AS attribute, gender AS value, dropout_prob, label_dropout FROM fi
  UNION ALL
  SELECT 'age_group', CASE WHEN age IS NULL OR age <= 0 OR age > 99 THEN NULL WHEN age <= 21 THEN '≤21'
    WHEN age <= 25 THEN '22-25' WHEN age <= 30 THEN '26-30' ELSE '30+' END, dropout_prob, label_dropout FROM fi
  UNION ALL
  SELECT 'scholarship', CASE WHEN scholarship THEN 'True' WHEN NOT scholarship THEN 'False' END, dropout_prob, label_dropout FROM fi
),
m AS (
  SELECT attribute, value, count(*) AS n,
    CAST(sum(CAST(dropout_prob AS DECIMAL(30,4))) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS ap,
    count(label_dropout) AS labelled,
    count(*) FILTER (WHERE dropout_prob >= 0.5 AND coalesce(label_dropout, 0) = 1) AS tp0,
    count(*) FILTER (WHERE dropout_prob >= 0.5 AND coalesce(label_dropout, 0) <> 1) AS fp0,
    count(*) FILTER (WHERE dropout_prob < 0.5 AND coalesce(label_dropout, 0) <> 1) AS tn0,
    count(*) FILTER (WHERE dropout_prob < 0.5 AND coalesce(label_dropout, 0) = 1) AS fn0
  FROM longer WHERE value IS NOT NULL AND dropout_prob IS NOT NULL GROUP BY 1, 2
),
grp AS (
  SELECT attribute, value, n, {_r4("ap")} AS avg_prob,
    CASE WHEN labelled = 0 THEN 0 ELSE tp0 END AS tp, CASE WHEN labelled = 0 THEN 0 ELSE fp0 END AS fp,
    CASE WHEN labelled = 0 THEN 0 ELSE tn0 END AS tn, CASE WHEN labelled = 0 THEN 0 ELSE fn0 END AS fn,
    CASE WHEN labelled > 0 THEN {_r4("CAST(tp0 AS DOUBLE) / nullif(CAST(tp0 + fn0 AS DOUBLE), 0)")} END AS tpr,
    CASE WHEN labelled > 0 THEN {_r4("CAST(fp0 AS DOUBLE) / nullif(CAST(fp0 + tn0 AS DOUBLE), 0)")} END AS fpr,
    CASE WHEN labelled > 0 THEN {_r4("CAST(fn0 AS DOUBLE) / nullif(CAST(fn0 + tp0 AS DOUBLE), 0)")} END AS fnr
  FROM m
)"""


def _check(metric: str, column: str, min_groups: int) -> str:
    v = f"CAST({column} AS DECIMAL(10,4))"
    return f"""SELECT attribute, '{metric}' AS metric, CAST(max({v}) - min({v}) AS DOUBLE) AS gap,
    list({{'value': value, 'metric_value': {column}}} ORDER BY value) AS details
  FROM grp GROUP BY attribute HAVING count({column}) >= {min_groups} AND max({v}) - min({v}) > 0.10"""


_VIOLATIONS = f"""
viol AS (
  {_check("Demographic Parity", "avg_prob", 1)}
  UNION ALL
  {_check("Predictive Equality (FPR)", "fpr", 2)}
  UNION ALL
  {_check("Equal Opportunity (TPR)", "tpr", 2)}
)"""

GROUP_FAIRNESS_SQL = f"{FAIRNESS_INPUT_CTE},{_GROUPS} SELECT * FROM grp WHERE attribute = 'gender'"

FAIRNESS_BY_ATTRIBUTE_SQL = f"{FAIRNESS_INPUT_CTE},{_GROUPS} SELECT * FROM grp"

FAIRNESS_VIOLATIONS_SQL = f"{FAIRNESS_INPUT_CTE},{_GROUPS},{_VIOLATIONS} SELECT * FROM viol"

FAIRNESS_REPORT_SQL = f"""{FAIRNESS_INPUT_CTE},{_GROUPS},{_VIOLATIONS},
failed AS (SELECT attribute, list(metric ORDER BY metric) AS violations FROM viol GROUP BY attribute)
SELECT g.*, coalesce(f.violations, []) AS violations FROM grp g LEFT JOIN failed f ON g.attribute = f.attribute"""
