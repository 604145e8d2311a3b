"""Forecast series against reference SQL; forecasts and backtests by their laws."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_frames_match, data_dir, duck, spark_rows
from edupulse.operators import forecasting as fc
from edupulse.operators.forecasting_sql import PREPARE_SERIES_SQL
from edupulse.plans import forecast_jobs as jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_prepare_series_matches_reference_sql(spark, scale):
    folder = data_dir(scale)
    assert_frames_match(jobs.prepare_series(spark, folder), duck(folder, PREPARE_SERIES_SQL), ["cohort_id", "metric", "ds"])


def test_forecasts_follow_their_laws(spark):
    folder = data_dir("sf0.01")
    points = spark_rows(jobs.prepare_series(spark, folder))
    out = spark_rows(jobs.forecast_series(spark, folder))
    sizes = points.groupby(["cohort_id", "metric"]).size()
    got = out.groupby(["cohort_id", "metric"]).size()
    assert (got.sort_index() == (sizes + 4).sort_index()).all()
    assert np.isfinite(out[["yhat", "yhat_lower", "yhat_upper"]].to_numpy(float)).all()
    assert (out["yhat_lower"] <= out["yhat"]).all() and (out["yhat"] <= out["yhat_upper"]).all()
    assert out.groupby(["cohort_id", "metric"])["is_future"].sum().eq(4).all()


def test_a_linear_series_is_continued(spark):
    start = dt.date(2024, 1, 1)
    rows = [(7, "avg_logins", start + dt.timedelta(weeks=i), 2.0 + 0.5 * i) for i in range(20)]
    points = spark.createDataFrame(rows, "cohort_id int, metric string, ds date, y double")
    out = fc.forecast_series(points).filter(F.col("is_future")).orderBy("ds").collect()
    for j, r in enumerate(out):
        want = 2.0 + 0.5 * (20 + j)
        assert abs(r.yhat - want) <= 0.05 * want
        assert r.ds == start + dt.timedelta(weeks=20 + j)


def test_backtests_follow_their_laws(spark):
    folder = data_dir("sf0.01")
    bt = spark_rows(jobs.backtest_forecasts(spark, folder))
    points = spark_rows(jobs.prepare_series(spark, folder))
    sizes = points.groupby(["cohort_id", "metric"]).size()
    assert set(map(tuple, bt[["cohort_id", "metric"]].to_numpy())) == set(sizes[sizes >= 13].index)
    assert (bt["n_cutoffs"] >= 1).all()
    assert (bt["mae"] <= bt["rmse"]).all() and (bt[["mae", "rmse", "mape"]] >= 0).all().all()


def test_cutoffs_start_in_the_middle_and_leave_no_later_point_out():
    weeks = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 12, 13, 20, 21]) * 7.0
    cutoffs = fc._cutoffs(weeks, 4)
    assert cutoffs[0] == weeks[11]
    tested = [(weeks > c) & (weeks <= c + 28) for c in cutoffs]
    assert (np.sum(tested, axis=0) == (weeks > weeks[11])).all()
    assert len(fc._cutoffs(weeks[:12], 4)) == 0


def test_forecasts_are_about_as_good_as_repeating_the_last_value(spark):
    folder = data_dir("sf0.1")
    points = spark_rows(jobs.prepare_series(spark, folder))
    naive = []
    for (_, metric), series in points.groupby(["cohort_id", "metric"]):
        series = series.sort_values("ds")
        days, y = fc._days(series["ds"]), series["y"].to_numpy(float)
        errors = [
            abs(y[days <= c][-1] - y[(days > c) & (days <= c + 28)]) / y[(days > c) & (days <= c + 28)] for c in fc._cutoffs(days, 4)
        ]
        naive.append((metric, np.concatenate(errors).mean()))
    frame = spark.createDataFrame(points, "cohort_id int, metric string, ds date, y double")
    ours = spark_rows(fc.backtest_forecasts(frame)).groupby("metric")["mape"].median()
    for metric, error in ours.items():
        assert error <= 1.5 * np.median([e for m, e in naive if m == metric]), metric


def test_one_odd_week_does_not_bend_the_forecast():
    days = 7.0 * np.arange(30)
    y = np.full(30, 50.0)
    y[27] = 5000.0
    ahead, _, _ = fc.TrendSeasonalityModel(0.05, 10.0).fit(days, y).predict(days[-1] + 7.0 * np.arange(1, 5))
    assert np.abs(ahead - 50).max() < 2.5


def test_forecast_engagement_writes_forecasts_and_replaces_store_rows(spark, scratch_dir):
    folder = data_dir("sf0.01")
    out = jobs.forecast_engagement(spark, folder, scratch_dir)
    store = spark.read.parquet(f"{scratch_dir}/store")
    run_id = store.agg(F.max("run_id")).first()[0]
    cohorts = {r.cohort_id for r in out.select("cohort_id").distinct().collect()}
    for c in cohorts:
        ids = {r.run_id for r in store.filter(F.col("cohort_id") == c).select("run_id").distinct().collect()}
        assert ids == {run_id}
    assert store.filter(F.col("run_id") == run_id).count() == out.count()
    assert out.count() == jobs.prepare_series(spark, folder).count() + 4 * out.select("cohort_id", "metric").distinct().count()
    report = jobs.forecast_report(out).first()
    assert (report.cohorts, report.rows) == (len(cohorts), out.count()) and report.metrics <= 4


def test_forecasting_without_a_series_fails(spark, scratch_dir, tmp_path):
    folder = data_dir("sf0.001")
    for name in ("cohorts", "students", "predictions", "forecast_runs", "lms_events"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        (table.limit(0) if name == "lms_events" else table).write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(jobs.NoForecastError):
        jobs.forecast_engagement(spark, str(tmp_path), scratch_dir)
