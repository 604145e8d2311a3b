"""Prediction, alert and report queries against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import assert_frames_match, data_dir, duck
from edupulse.operators import alerts as al
from edupulse.operators import reports_sql as sql
from edupulse.plans import report_jobs as jobs

CASES = [
    ("latest_prediction", sql.LATEST_PREDICTION_SQL, ["student_id"]),
    ("risk_label", sql.RISK_LABEL_SQL, ["prediction_id"]),
    ("generate_alerts", sql.GENERATE_ALERTS_SQL, ["student_id"]),
    ("update_risk_scores", sql.UPDATE_RISK_SCORES_SQL, ["student_id", "week_start"]),
    ("age_group", sql.AGE_GROUP_SQL, ["student_id"]),
    ("open_alerts", sql.OPEN_ALERTS_SQL, ["alert_id"]),
    ("resolve_alerts", sql.RESOLVE_ALERTS_SQL, ["alert_id"]),
    ("alert_backlog_by_cohort", sql.ALERT_BACKLOG_BY_COHORT_SQL, ["cohort_id", "severity"]),
    ("list_alerts", sql.LIST_ALERTS_SQL, ["alert_id"]),
    ("student_trend", sql.STUDENT_TREND_SQL, ["student_id", "week_start"]),
    ("student_detail", sql.STUDENT_DETAIL_SQL, ["student_id"]),
    ("cohort_weeks", sql.COHORT_WEEKS_SQL, ["student_id", "week_start"]),
    ("cohort_summary", sql.COHORT_SUMMARY_SQL, ["cohort_id"]),
    ("cohort_stats", sql.COHORT_STATS_SQL, ["cohort_id"]),
    ("cohort_risk_distribution", sql.COHORT_RISK_DISTRIBUTION_SQL, ["cohort_id", "risk_label"]),
    ("cohort_weekly_engagement", sql.COHORT_WEEKLY_ENGAGEMENT_SQL, ["cohort_id", "week_start"]),
    ("engagement_history", sql.ENGAGEMENT_HISTORY_SQL, ["ds"]),
    ("cohort_series", sql.COHORT_SERIES_SQL, ["cohort_id", "ds"]),
    ("dropout_by_cohort", sql.DROPOUT_BY_COHORT_SQL, ["name"]),
    ("risk_distribution", sql.RISK_DISTRIBUTION_SQL, ["risk_label"]),
    ("global_kpis", sql.GLOBAL_KPIS_SQL, None),
    ("list_students", sql.LIST_STUDENTS_SQL, ["student_id"]),
    ("list_predictions", sql.LIST_PREDICTIONS_SQL, ["prediction_id"]),
    ("top_at_risk", sql.TOP_AT_RISK_SQL, ["cohort_id", "rank"]),
    ("student_progress", sql.STUDENT_PROGRESS_SQL, ["student_id", "week_start"]),
    ("engagement_heatmap", sql.ENGAGEMENT_HEATMAP_SQL, ["student_id", "week_start"]),
]


# What the reference SQL of these queries asks for.
ARGUMENTS = {
    "list_students": {"cohort_id": 1, "risk_label": "medium"},
    "list_predictions": {"risk_label": "critical", "offset": 20},
    "list_alerts": {"severity": "critical", "resolved": False},
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, query, key):
    folder = data_dir(scale)
    arguments = ARGUMENTS.get(name, {})
    if name == "cohort_weeks":
        arguments = {"cohort_name": jobs.read_table(spark, folder, "cohorts").filter("cohort_id = 3").first()["name"]}
    got = getattr(jobs, name)(spark, folder, **arguments)
    assert_frames_match(got, duck(folder, query), key)


def test_unset_filters_keep_everything(spark):
    folder = data_dir("sf0.01")
    for job, table in ((jobs.list_students, "students"), (jobs.list_predictions, "predictions"), (jobs.list_alerts, "alerts")):
        assert job(spark, folder, limit=1).first()["total"] == jobs.read_table(spark, folder, table).count()


def test_students_of_an_unlisted_cohort_keep_its_id(spark):
    students = spark.createDataFrame([(1, 77), (2, None)], "student_id long, cohort_id int")
    schema = "alert_id long, student_id long, severity string, triggered_at timestamp, resolved_at timestamp"
    alerts = spark.createDataFrame([(i, i, "High ", None, None) for i in (1, 2, 3)], schema)
    found = al.alert_backlog_by_cohort(alerts, students).collect()
    assert {(r.cohort_id, r.severity, r.n_open) for r in found} == {(77, "high", 1), (None, "high", 2)}


def test_a_second_alert_run_adds_nothing(spark, scratch_dir):
    folder = data_dir("sf0.01")
    store = f"{scratch_dir}/alerts"
    first = jobs.run_generate_alerts(spark, folder, store)
    assert first.count() == jobs.generate_alerts(spark, folder).count() > 0
    assert jobs.run_generate_alerts(spark, folder, store).count() == 0
    assert spark.read.parquet(store).count() == first.count()


def test_store_runs_write_what_their_queries_return(spark, scratch_dir):
    folder = data_dir("sf0.01")
    counts = jobs.run_resolve_alerts(spark, folder, f"{scratch_dir}/resolved").first()
    requests = jobs.read_table(spark, folder, "alert_resolutions").count()
    assert counts.requests_applied + counts.requests_unknown == requests
    assert_frames_match(spark.read.parquet(f"{scratch_dir}/resolved"), duck(folder, sql.RESOLVE_ALERTS_SQL), ["alert_id"])
    scored = jobs.run_update_risk_scores(spark, folder, f"{scratch_dir}/weekly")
    want = duck(folder, sql.UPDATE_RISK_SCORES_SQL)
    assert_frames_match(scored.select(*want.columns), want, ["student_id", "week_start"])


def test_approx_median_within_rank_tolerance(spark):
    folder = data_dir("sf0.01")
    exact = {(r.cohort_id, r.week_start): r for r in jobs.cohort_weekly_engagement(spark, folder).collect()}
    approx = {(r.cohort_id, r.week_start): r for r in jobs.approx_cohort_weekly_engagement(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    scored = jobs.update_risk_scores(spark, folder).join(
        jobs.read_table(spark, folder, "students").select("student_id", "cohort_id"), "student_id"
    )
    values = {}
    for r in scored.filter(F.col("dropout_risk_score").isNotNull()).collect():
        values.setdefault((r.cohort_id, r.week_start), []).append(r.dropout_risk_score)
    for k, e in exact.items():
        a = approx[k]
        assert (a.avg_logins, a.avg_time_min, a.avg_quiz_pass) == (e.avg_logins, e.avg_time_min, e.avg_quiz_pass)
        vals = sorted(values.get(k, []))
        if not vals:
            assert a.dropout_risk_p50 is None
            continue
        m = len(vals)
        mid = (m - 1) / 2
        ok = [round(v, 4) for i, v in enumerate(vals) if abs(i - mid) <= 0.01 * m + 0.5]
        assert a.dropout_risk_p50 in ok


def test_approx_active_students_within_five_percent(spark):
    folder = data_dir("sf0.01")
    from edupulse.plans.feature_jobs import clean_events

    ev = clean_events(spark, folder)
    exact = ev.groupBy("week_start", "event_type").agg(F.count_distinct("student_id").alias("n")).unionByName(
        ev.groupBy("week_start").agg(F.count_distinct("student_id").alias("n")).withColumn("event_type", F.lit("all"))
    )
    got = jobs.approx_weekly_active_students(spark, folder)
    j = got.join(exact, ["week_start", "event_type"], "full").collect()
    assert all(r.n is not None and r.active_students is not None for r in j)
    assert all(abs(r.active_students - r.n) <= 0.05 * r.n for r in j)


def test_risk_label_cuts(spark):
    from edupulse.functions.expressions import risk_label

    df = spark.createDataFrame([(0.05,), (0.2,), (0.3,), (0.5,), (0.6,), (0.75,), (0.95,), (None,)], "p double")
    got = [r.l for r in df.select(risk_label("p", 0.5).alias("l")).collect()]
    assert got == ["low", "medium", "medium", "high", "high", "critical", "critical", None]


def test_as_of_risk_score_ignores_later_predictions(spark):
    import datetime as dt

    from edupulse.operators.predictions import update_risk_scores

    weekly = spark.createDataFrame([(1, dt.date(2024, 9, 2)), (1, dt.date(2024, 9, 9))], "student_id long, week_start date")
    preds = spark.createDataFrame(
        [
            (10, 1, dt.datetime(2024, 9, 10, 6), 0.3),  # after the first week's cut-off of 2024-09-10 00:00
            (11, 1, dt.datetime(2024, 9, 9, 23, 59), 0.4),
            (12, 1, dt.datetime(2024, 9, 9, 23, 59), 0.6),  # tie on time: greater id wins
            (13, 1, dt.datetime(2024, 9, 17, 0, 0), 0.9),  # exactly at the second cut-off: excluded
        ],
        "prediction_id long, student_id long, predicted_at timestamp, dropout_prob double",
    )
    out = {r.week_start.isoformat(): r.dropout_risk_score for r in update_risk_scores(weekly, preds).collect()}
    assert out == {"2024-09-02": 0.6, "2024-09-09": 0.3}


def test_resolution_counts(spark):
    folder = data_dir("sf0.01")
    from edupulse.operators.alerts import resolution_counts

    r = resolution_counts(jobs.read_table(spark, folder, "alerts"), jobs.read_table(spark, folder, "alert_resolutions")).first()
    total = jobs.read_table(spark, folder, "alert_resolutions").count()
    assert r.requests_applied + r.requests_unknown == total
