"""Reference SQL (DuckDB dialect) for segmentation inputs and recommendation queries.

``segment_sql`` states the queries that describe a given segmentation over
a CTE named ``labels`` (student_id, cluster_id) that the caller supplies;
it may read ``profile`` and ``points``.
"""

from edupulse.operators.features_sql import BASE
from edupulse.schemas import CLUSTER_FEATURES

BEHAVIOURS = ["login_count", "total_time_min", "videos_watched", "quiz_attempts", "quiz_pass_rate", "forum_posts",
              "assignments_on_time"]

_PROFILE = ",\n".join(f"  coalesce(avg(CAST({f} AS DOUBLE)), 0.0) AS {f}" for f in CLUSTER_FEATURES)

PROFILE_CTE = f"""
profile AS (SELECT student_id,
{_PROFILE}
FROM weekly GROUP BY student_id)"""

STUDENT_PROFILE_SQL = f"{BASE},{PROFILE_CTE} SELECT * FROM profile"

_STATS = ", ".join(f"avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}" for f in CLUSTER_FEATURES)
_POINT = ", ".join(
    f"CASE WHEN s_{f} = 0 THEN 0.0 ELSE ({f} - m_{f}) / s_{f} END AS {f}" for f in CLUSTER_FEATURES
)

POINTS_CTE = f"""{PROFILE_CTE},
pstats AS (SELECT {_STATS} FROM profile),
points AS (SELECT student_id, {_POINT} FROM profile, pstats)"""

_REC_MEANS = ", ".join(f"avg(CAST({b} AS DOUBLE)) AS {b}" for b in BEHAVIOURS)
_REC_LONG = " UNION ALL ".join(
    f"SELECT student_id, '{b}' AS behaviour, round_even({b} * 100.0, 0) / 100.0 AS current_value FROM recmeans"
    for b in BEHAVIOURS
)

RECENT_CTE = f"""
recent AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY week_start DESC) AS r FROM weekly)
  WHERE r <= 4
),
recmeans AS (SELECT student_id, {_REC_MEANS} FROM recent GROUP BY student_id),
current AS ({_REC_LONG})"""

RECENT_BEHAVIOUR_SQL = f"{BASE},{RECENT_CTE} SELECT * FROM current"

_CENT = ", ".join(f"avg(p.{f}) AS {f}" for f in CLUSTER_FEATURES)
_IMP = " UNION ALL ".join(f"SELECT '{f}' AS feature, avg(abs({f})) AS importance FROM cents" for f in CLUSTER_FEATURES)
_PCTS = {"total_time_min": 0.70, "quiz_pass_rate": 0.80, "assignments_on_time": 0.90}
_TARGETS = " UNION ALL ".join(
    f"SELECT cluster_id, '{b}' AS behaviour, {_PCTS.get(b, 0.75)} AS percentile, "
    f"quantile_cont(CAST({b} AS DOUBLE), {_PCTS.get(b, 0.75)}) AS q FROM attached GROUP BY cluster_id"
    for b in BEHAVIOURS
)
_CORR = " UNION ALL ".join(
    f"SELECT cluster_id, '{b}' AS behaviour, {i} AS ord, corr(coalesce(CAST({b} AS DOUBLE), 0.0), improvement) AS c, "
    f"stddev_samp(coalesce(CAST({b} AS DOUBLE), 0.0)) AS s FROM improws GROUP BY cluster_id"
    for i, b in enumerate(BEHAVIOURS)
)

SEGMENT_CTE = f"""
cents AS (SELECT l.cluster_id, {_CENT} FROM points p JOIN labels l USING (student_id) GROUP BY l.cluster_id),
names AS (
  SELECT CAST(cluster_id AS INTEGER) AS cluster_id, engagement, CAST(rank AS INTEGER) AS rank,
    CASE rank WHEN 0 THEN 'Très engagé' WHEN 1 THEN 'Engagé' WHEN 2 THEN 'Passif' WHEN 3 THEN 'À risque'
      ELSE 'Cluster ' || CAST(rank AS VARCHAR) END AS cluster_name
  FROM (
    SELECT cluster_id, (login_count + total_time_min + avg_score + quiz_pass_rate) / 4.0 AS engagement,
      row_number() OVER (ORDER BY (login_count + total_time_min + avg_score + quiz_pass_rate) / 4.0 DESC, cluster_id) - 1 AS rank
    FROM cents
  )
),
attached AS (
  SELECT w.*, CAST(l.cluster_id AS INTEGER) AS cluster_id, n.cluster_name
  FROM weekly w LEFT JOIN labels l USING (student_id) LEFT JOIN names n ON n.cluster_id = l.cluster_id
),
improvement AS (
  SELECT student_id, week_start, cluster_id,
    lead(CAST(avg_score AS DOUBLE)) OVER (PARTITION BY student_id ORDER BY week_start) - CAST(avg_score AS DOUBLE) AS improvement
  FROM attached
),
improws AS (SELECT a.*, i.improvement FROM attached a JOIN improvement i USING (student_id, week_start)
            WHERE i.improvement IS NOT NULL),
corrs AS (
  SELECT CAST(cluster_id AS INTEGER) AS cluster_id, behaviour, ord, CASE WHEN isnan(c) THEN NULL ELSE c END AS correlation
  FROM ({_CORR}) WHERE s IS NULL OR s <> 0
),
top AS (
  SELECT cluster_id, CAST(rank AS INTEGER) AS rank, behaviour, correlation FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY correlation DESC, ord) AS rank FROM corrs
    WHERE correlation > 0
  ) WHERE rank <= 3
),
targets AS (
  SELECT CAST(cluster_id AS INTEGER) AS cluster_id, behaviour, CAST(percentile AS DOUBLE) AS percentile,
    round_even(q * 100.0, 0) / 100.0 AS target_value
  FROM ({_TARGETS})
)"""


def segment_sql(labels_cte: str) -> dict[str, str]:
    """Reference SQL of the queries over a segmentation given as the CTE text ``labels_cte``."""
    base = f"{BASE},{POINTS_CTE},{labels_cte},{SEGMENT_CTE}"
    return {
        "name_clusters": f"{base} SELECT * FROM names",
        "centroid_importance": f"""{base}
SELECT feature, importance, CAST(row_number() OVER (ORDER BY importance DESC, feature) AS INTEGER) AS rank FROM ({_IMP})""",
        "cluster_distribution": f"""{base},
counts AS (SELECT cluster_id, count(*) AS n_students FROM labels GROUP BY cluster_id)
SELECT CAST(c.cluster_id AS INTEGER) AS cluster_id, n.cluster_name, c.n_students,
  c.n_students / sum(c.n_students) OVER () AS share,
  CAST(row_number() OVER (ORDER BY c.n_students DESC, c.cluster_id) AS INTEGER) AS row_num
FROM counts c LEFT JOIN names n ON n.cluster_id = c.cluster_id""",
        "attach_clusters": f"{base} SELECT * FROM attached",
        "next_week_improvement": f"{base} SELECT * FROM improvement",
        "lead_correlations": f"{base} SELECT cluster_id, behaviour, correlation FROM corrs",
        "top_behaviours": f"{base} SELECT * FROM top",
        "cluster_targets": f"{base} SELECT * FROM targets",
        "recommend": f"""{base},{RECENT_CTE},
latest AS (
  SELECT student_id, cluster_id FROM (
    SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY week_start DESC) AS r FROM attached) WHERE r = 1
),
fallback AS (SELECT * FROM (VALUES (1, 'login_count', 0.4::DOUBLE), (2, 'videos_watched', 0.35::DOUBLE),
                                   (3, 'quiz_attempts', 0.3::DOUBLE)) AS f(rank, behaviour, correlation)),
items AS (
  SELECT l.student_id, l.cluster_id, t.rank, t.behaviour, t.correlation FROM latest l JOIN top t USING (cluster_id)
  UNION ALL
  SELECT l.student_id, l.cluster_id, f.rank, f.behaviour, f.correlation FROM latest l, fallback f
  WHERE l.cluster_id NOT IN (SELECT cluster_id FROM top)
)
SELECT i.student_id, i.cluster_id, CAST(i.rank AS INTEGER) AS rank, i.behaviour,
  CASE i.behaviour WHEN 'login_count' THEN 'connections' WHEN 'total_time_min' THEN 'time'
    WHEN 'videos_watched' THEN 'videos' WHEN 'quiz_attempts' THEN 'quiz' WHEN 'quiz_pass_rate' THEN 'quiz_quality'
    WHEN 'forum_posts' THEN 'forum' WHEN 'assignments_on_time' THEN 'assignments' END AS action_type,
  c.current_value, t.target_value, round_even(i.correlation * 10000.0, 0) / 10000.0 AS correlation,
  CASE WHEN round_even(abs(i.correlation) * 20.0, 0) = 0 THEN NULL ELSE round_even(abs(i.correlation) * 20.0, 0) END
    AS expected_gain_pct
FROM items i LEFT JOIN current c ON c.student_id = i.student_id AND c.behaviour = i.behaviour
LEFT JOIN targets t ON t.cluster_id = i.cluster_id AND t.behaviour = i.behaviour""",
    }
