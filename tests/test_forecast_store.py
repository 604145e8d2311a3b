"""Forecast store queries against their reference SQL, plus replay of runs one by one."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import assert_frames_match, data_dir, duck
from edupulse.operators import forecast_store as fs
from edupulse.operators import forecast_store_sql as sql
from edupulse.operators import reports_sql
from edupulse.plans import report_jobs as jobs
from edupulse.schemas import TABLE_SCHEMAS

CASES = [
    ("replace_cohort_forecasts", sql.REPLACE_COHORT_FORECASTS_SQL, ["cohort_id", "metric", "ds"]),
    ("list_forecasts", sql.LIST_FORECASTS_SQL, ["row_num"]),
    ("forecast_timeline", sql.FORECAST_TIMELINE_SQL, ["cohort_id", "metric", "ds", "kind"]),
    ("mean_risk_by_attribute", reports_sql.MEAN_RISK_BY_ATTRIBUTE_SQL, ["attribute", "group_value"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, query, key):
    folder = data_dir(scale)
    got = getattr(jobs, name)(spark, folder)
    assert_frames_match(got, duck(folder, query), key)


def _run(run_id, cohort, metric, day, created, future=True, y=1.0):
    ts = dt.datetime(2024, 1, 1) + dt.timedelta(hours=created)
    return (run_id, cohort, f"c{cohort}", metric, dt.date(2024, 1, day), y, y - 1, y + 1, future, ts)


def test_latest_run_replaces_all_metrics_of_its_cohorts(spark):
    rows = [
        _run(1, 0, "avg_logins", 1, 0), _run(1, 0, "avg_time_min", 1, 0), _run(1, 1, "avg_logins", 1, 0),
        # run 2 carries cohort 0 with one metric only: the other metric of cohort 0 goes away
        _run(2, 0, "avg_logins", 8, 5, y=7.0), _run(2, 0, "avg_logins", 8, 5, y=7.0),
        # runs 3 and 4 share a creation time: the larger run id is applied last
        _run(4, 1, "avg_time_min", 2, 9, y=4.0), _run(3, 1, "avg_logins", 3, 9, y=3.0),
        _run(5, 2, "dropout_risk_p50", 4, 1, future=False),
    ]
    runs = spark.createDataFrame(rows, TABLE_SCHEMAS["forecast_runs"])
    store = fs.replace_cohort_forecasts(runs)
    got = sorted((r.cohort_id, r.metric, r.ds.day, r.run_id, r.yhat) for r in store.collect())
    assert got == [(0, "avg_logins", 8, 2, 7.0), (1, "avg_time_min", 2, 4, 4.0), (2, "dropout_risk_p50", 4, 5, 1.0)]
    listed = fs.list_forecasts(store).orderBy("row_num").collect()
    assert [(r.cohort_id, r.row_num) for r in listed] == [(0, 1), (1, 2)]
    assert fs.list_forecasts(store, cohort_id=0, future_only=False).count() == 1
    assert fs.list_forecasts(store, metric="dropout_risk_p50", future_only=False).count() == 1


def test_store_is_written_to_a_new_location(spark, scratch_dir):
    folder = data_dir("odd")
    out = f"{scratch_dir}/store"
    written = jobs.run_replace_cohort_forecasts(spark, folder, out)
    assert written.count() == jobs.replace_cohort_forecasts(spark, folder).count()
    assert written.filter(F.col("cohort_id").isNull()).count() == jobs.replace_cohort_forecasts(
        spark, folder).filter(F.col("cohort_id").isNull()).count()
