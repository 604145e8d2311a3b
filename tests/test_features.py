"""Feature queries against their reference SQL on the table folders."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import assert_frames_match, data_dir, duck
from edupulse.operators import features_sql as sql
from edupulse.plans import feature_jobs as jobs
from edupulse.sources.ingest import ingest_events, run_ingest
from edupulse.sources.tables import read_csv_table, read_table, write_csv_table

CASES = [
    ("clean_events", sql.CLEAN_EVENTS_SQL, ["event_id"]),
    ("weekly_features", sql.WEEKLY_FEATURES_SQL, ["student_id", "week_start"]),
    ("feature_table", sql.FEATURE_TABLE_SQL, ["student_id", "week_start"]),
    ("recent_weeks", sql.RECENT_WEEKS_SQL, ["student_id", "week_start"]),
    ("feature_summary", sql.FEATURE_SUMMARY_SQL, None),
    ("latest_features", sql.LATEST_FEATURES_SQL, ["student_id"]),
    ("engagement_score", sql.ENGAGEMENT_SCORE_SQL, ["student_id", "week_start"]),
    ("engagement_band", sql.ENGAGEMENT_BAND_SQL, ["student_id", "week_start"]),
    ("last_known_values", sql.LAST_KNOWN_VALUES_SQL, ["student_id"]),
    ("least_engaged_latest_week", sql.LEAST_ENGAGED_LATEST_WEEK_SQL, ["student_id"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, query, key):
    folder = data_dir(scale)
    got = getattr(jobs, name)(spark, folder)
    assert_frames_match(got, duck(folder, query), key)


def _events(spark, rows):
    schema = "student_id long, event_type string, event_ts timestamp, duration_sec int, score double"
    return spark.createDataFrame(rows, schema)


def test_weekly_measures_by_hand(spark):
    import datetime as dt

    monday = dt.datetime(2024, 9, 2, 10, 0)
    rows = []
    for week in range(2):
        ts = monday + dt.timedelta(days=7 * week)
        rows += [
            (1, "login", ts, 3600, None),
            (1, "quiz_attempt", ts, 600, 75.0),
            (1, "quiz_pass", ts, None, 75.0),
            (1, "video_view", ts, 900, None),
            (1, "forum_post", ts, None, None),
            (1, "assignment_submit", ts, None, 80.0),
        ]
    out = jobs.feat.weekly_features(_events(spark, rows)).orderBy("week_start").collect()
    assert len(out) == 2
    r = out[0]
    assert (r.login_count, r.total_time_min, r.videos_watched, r.quiz_attempts) == (1, 60.0, 1, 1)
    assert (r.quiz_pass_rate, r.avg_score, r.forum_posts, r.assignments_on_time, r.assignments_late) == (
        1.0, 76.67, 1, 1, 0,
    )


def test_week_boundaries_are_utc_mondays(spark):
    import datetime as dt

    rows = [
        (1, "login", dt.datetime(2024, 9, 8, 23, 59, 59), 60, None),  # Sunday night
        (1, "login", dt.datetime(2024, 9, 9, 0, 0, 0), 60, None),  # Monday
        (1, "login", dt.datetime(2024, 12, 31, 12, 0, 0), 60, None),  # ISO week 1 of 2025
    ]
    weeks = [r.week_start.isoformat() for r in jobs.feat.weekly_features(_events(spark, rows)).orderBy("week_start").collect()]
    assert weeks == ["2024-09-02", "2024-09-09", "2024-12-30"]


def test_no_attempt_and_more_passes_than_attempts(spark):
    import datetime as dt

    ts = dt.datetime(2024, 9, 3)
    rows = [(1, "quiz_pass", ts, None, 50.0), (2, "quiz_attempt", ts, 10, 40.0)]
    rows += [(2, "quiz_pass", ts, None, 40.0), (2, "quiz_pass", ts, None, 40.0)]
    out = {r.student_id: r for r in jobs.feat.weekly_features(_events(spark, rows)).collect()}
    assert out[1].quiz_pass_rate is None and out[1].total_time_min == 0.0
    assert out[2].quiz_pass_rate == 2.0


def test_rolling_trend_skips_nulls_and_counts_rows(spark):
    import datetime as dt

    schema = "student_id long, week_start date, login_count int, total_time_min double, quiz_pass_rate double, avg_score double"
    d = dt.date(2024, 9, 2)
    rows = [
        (1, d, 1, 10.0, None, 50.0),
        (1, d + dt.timedelta(days=7), 3, 20.0, 0.5, None),
        (1, d + dt.timedelta(days=28), 5, 30.0, 1.0, 70.0),  # a gap of three weeks still counts as the previous row
        (1, d + dt.timedelta(days=35), 7, 40.0, None, 80.0),
        (1, d + dt.timedelta(days=42), 9, 50.0, None, 90.0),
    ]
    out = jobs.feat.add_rolling_features(spark.createDataFrame(rows, schema)).orderBy("week_start").collect()
    assert out[0].login_count_delta is None
    assert out[2].login_count_delta == 2.0
    assert out[4].login_count_trend4 == 6.0
    assert out[0].quiz_pass_rate_trend4 is None
    assert out[3].quiz_pass_rate_trend4 == 0.75
    assert out[2].avg_score_delta is None


def test_feature_label_and_defaults(spark):
    import datetime as dt

    weekly = spark.createDataFrame(
        [(1, dt.date(2024, 10, 28)), (1, dt.date(2024, 11, 4)), (2, dt.date(2024, 11, 4)), (3, dt.date(2024, 11, 4))],
        "student_id long, week_start date",
    )
    students = spark.createDataFrame(
        [
            (1, 1, " Dropped_Out", dt.date(2024, 11, 1), None, False, True, None, 21, "F"),
            (2, 1, "enrolled", None, 14.0, None, False, 5.0, 22, "m"),
        ],
        "student_id long, cohort_id int, status string, dropout_date date, entry_grade double, has_job boolean,"
        " scholarship boolean, distance_km double, age int, gender string",
    )
    out = {
        (r.student_id, r.week_start.isoformat()): r
        for r in jobs.feat.merge_student_info(weekly, students).collect()
    }
    assert out[(1, "2024-10-28")].label_dropout == 1
    assert out[(1, "2024-11-04")].label_dropout == 0
    assert out[(2, "2024-11-04")].gender_enc == 0 and out[(2, "2024-11-04")].has_job == 0
    unknown = out[(3, "2024-11-04")]
    assert (unknown.cohort_id, unknown.entry_grade, unknown.age, unknown.gender_enc) == (1, 12.0, 23, -1)
    assert out[(1, "2024-10-28")].entry_grade == 12.0


def test_ingest_quarantine_reasons(spark):
    folder = data_dir("odd")
    from edupulse.sources.ingest import ingest_events
    from edupulse.sources.tables import read_table

    res = ingest_events(read_table(spark, folder, "lms_events"), read_table(spark, folder, "students"))
    reasons = {r.reason for r in res.quarantine.select("reason").distinct().collect()}
    assert reasons <= {"null_key", "unknown_student", "bad_type"}
    clean_ids = res.clean.select("event_id")
    bad_ids = res.quarantine.select("event_id")
    assert clean_ids.intersect(bad_ids).count() == 0
    assert res.clean.groupBy("event_id").count().filter(F.col("count") > 1).count() == 0
    raw_ids = read_table(spark, folder, "lms_events").select("event_id").distinct().count()
    assert clean_ids.count() + bad_ids.count() == raw_ids


def test_run_build_feature_table_writes(spark, scratch_dir):
    import os

    folder = data_dir("sf0.001")
    summary = jobs.run_build_feature_table(
        spark, folder, os.path.join(scratch_dir, "features"), os.path.join(scratch_dir, "weekly")
    ).collect()[0]
    expected = jobs.feature_summary(spark, folder).collect()[0]
    assert summary == expected
    assert os.path.isdir(os.path.join(scratch_dir, "features"))
    assert any(p.startswith("week_start=") for p in os.listdir(os.path.join(scratch_dir, "features")))


def test_run_ingest_writes_clean_weeks_and_quarantine(spark, scratch_dir):
    folder = data_dir("sf0.01")
    counts = {r.outcome: r.n_events for r in run_ingest(spark, folder, f"{scratch_dir}/clean", f"{scratch_dir}/bad").collect()}
    clean = spark.read.parquet(f"{scratch_dir}/clean")
    assert counts.pop("accepted") == clean.count() == jobs.clean_events(spark, folder).count()
    assert sum(counts.values()) == spark.read.parquet(f"{scratch_dir}/bad").count()
    files = clean.select("week_start", F.input_file_name().alias("file")).distinct().groupBy("week_start").count()
    assert files.agg(F.max("count")).first()[0] <= 2  # a few files per week, not one from every task


def test_events_without_a_student_are_rejected_whatever_their_id(spark):
    events = read_table(spark, data_dir("sf0.01"), "lms_events").limit(1)
    students = read_table(spark, data_dir("sf0.01"), "students")
    known = students.first().student_id
    lost = events.withColumn("student_id", F.lit(None).cast("long")).withColumn("event_id", F.lit(known))
    assert [r.reason for r in ingest_events(lost, students).quarantine.collect()] == ["null_key"]


def test_csv_tables_come_back(spark, scratch_dir):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("start_date", T.DateType()), T.StructField("note", T.StringType())])
    rows = spark.createDataFrame([(1, "2024-01-05", "a"), (2, "not a date", None)], "id long, start_date string, note string")
    write_csv_table(rows, f"{scratch_dir}/t.csv")
    got = read_csv_table(spark, f"{scratch_dir}/t.csv", schema, drop_cols=["note"])
    assert sorted(tuple(r) for r in got.collect()) == [(1, dt.date(2024, 1, 5)), (2, None)]
    assert read_csv_table(spark, f"{scratch_dir}/missing.csv", schema) is None
