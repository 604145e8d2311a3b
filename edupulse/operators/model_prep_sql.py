"""Reference SQL (DuckDB dialect) for the model preparation queries."""

from edupulse.operators.features_sql import FEATURE_BASE
from edupulse.schemas import MODEL_FEATURES

SPLIT_CTE = """
positioned AS (SELECT *, row_number() OVER (ORDER BY week_start, student_id) - 1 AS pos, count(*) OVER () AS n FROM features),
split AS (
  SELECT *, CASE WHEN pos < floor(n * (1 - 0.15 - 0.15)) THEN 'train'
                 WHEN pos < floor(n * (1 - 0.15)) THEN 'validation' ELSE 'test' END AS split
  FROM positioned
),
train AS (SELECT * FROM split WHERE split = 'train')"""

TEMPORAL_SPLIT_SQL = f"""{FEATURE_BASE},{SPLIT_CTE}
SELECT student_id, week_start, split FROM split"""

_MED = ",\n".join(f"  quantile_cont(CAST({f} AS DOUBLE), 0.5) AS {f}" for f in MODEL_FEATURES)
_MED_LONG = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{f}' AS feature, {f} AS median FROM meds" for i, f in enumerate(MODEL_FEATURES)
)

MEDIANS_CTE = f"""
meds AS (SELECT
{_MED}
FROM train),
medlong AS ({_MED_LONG})"""

IMPUTE_MEDIAN_SQL = f"""{FEATURE_BASE},{SPLIT_CTE},{MEDIANS_CTE}
SELECT CAST(position AS INTEGER) AS position, feature, CAST(median AS DOUBLE) AS median FROM medlong"""

_FILLED = ",\n".join(f"  coalesce(CAST(t.{f} AS DOUBLE), m.{f}) AS {f}" for f in MODEL_FEATURES)
_STATS_LONG = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{f}' AS feature, avg({f}) AS mean, stddev_pop({f}) AS std FROM filled"
    for i, f in enumerate(MODEL_FEATURES)
)

STANDARDIZE_SQL = f"""{FEATURE_BASE},{SPLIT_CTE},{MEDIANS_CTE},
filled AS (SELECT
{_FILLED}
FROM train t, meds m)
SELECT CAST(position AS INTEGER) AS position, feature, CAST(mean AS DOUBLE) AS mean, CAST(std AS DOUBLE) AS std
FROM ({_STATS_LONG})"""

CLASS_WEIGHTS_SQL = f"""{FEATURE_BASE},{SPLIT_CTE}
SELECT count(*) FILTER (WHERE label_dropout = 0) AS negatives, count(*) FILTER (WHERE label_dropout = 1) AS positives,
  CAST(count(*) FILTER (WHERE label_dropout = 0) AS DOUBLE)
    / CAST(greatest(count(*) FILTER (WHERE label_dropout = 1), 1) AS DOUBLE) AS pos_weight
FROM train"""
