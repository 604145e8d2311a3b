"""Forecast jobs: cohort metric series, forecasts, backtests and the forecast store run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.operators import forecast_store as fs
from edupulse.operators import forecasting as fc
from edupulse.plans.report_jobs import cohort_series
from edupulse.session import cut_lineage
from edupulse.sources.tables import read_table, write_parquet_table


class NoForecastError(RuntimeError):
    """Raised when no cohort metric series is long enough to forecast."""


def prepare_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return fc.prepare_series(cohort_series(spark, source_dir, scored_only=False))


def _named(spark: SparkSession, source_dir: str, forecasts: DataFrame) -> DataFrame:
    names = read_table(spark, source_dir, "cohorts").select("cohort_id", F.col("name").alias("cohort_name"))
    return forecasts.join(names, "cohort_id", "left").select(
        "cohort_id", "cohort_name", "metric", "ds", "yhat", "yhat_lower", "yhat_upper", "is_future"
    )


def forecast_series(spark: SparkSession, source_dir: str, horizon: int = fc.HORIZON) -> DataFrame:
    """Fitted history and future weeks of every cohort metric series, with the cohort name."""
    return _named(spark, source_dir, fc.forecast_series(prepare_series(spark, source_dir), horizon))


def backtest_forecasts(spark: SparkSession, source_dir: str, horizon: int = fc.HORIZON) -> DataFrame:
    return fc.backtest_forecasts(prepare_series(spark, source_dir), horizon)


def forecast_engagement(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, horizon: int = fc.HORIZON
) -> DataFrame:
    """Forecast every cohort metric, write the forecasts and the new forecast store, return the forecasts.

    ``out_dir`` receives ``forecasts`` (this run) and ``store`` (the stored
    forecasts after this run replaced its cohorts' rows); by default a new
    folder inside the session's checkpoint folder. Raises
    ``NoForecastError`` when no series qualifies.
    """
    if out_dir is None:
        base = spark.sparkContext.getCheckpointDir()
        if not base:
            raise ValueError("give out_dir or set a checkpoint folder")
        out_dir = f"{base.rstrip('/')}/forecast-{uuid.uuid4().hex}"
    forecasts = cut_lineage(forecast_series(spark, source_dir, horizon))
    if forecasts.isEmpty():
        raise NoForecastError("no cohort metric series is long enough to forecast")
    write_parquet_table(forecasts, f"{out_dir}/forecasts", sort_within=["cohort_id", "metric", "ds"])
    runs = read_table(spark, source_dir, "forecast_runs")
    next_id = runs.agg(F.coalesce(F.max("run_id"), F.lit(0)) + 1).first()[0]  # one value
    run = spark.read.parquet(f"{out_dir}/forecasts").select(
        F.lit(next_id).cast("long").alias("run_id"), "cohort_id", "cohort_name", "metric", "ds", "yhat",
        "yhat_lower", "yhat_upper", "is_future", F.current_timestamp().alias("created_at"),
    )
    store = fs.replace_cohort_forecasts(runs.unionByName(run))
    write_parquet_table(store, f"{out_dir}/store", sort_within=["cohort_id", "metric"])
    return spark.read.parquet(f"{out_dir}/forecasts")


def forecast_report(forecasts: DataFrame) -> DataFrame:
    """Cohorts, metrics, future weeks and rows of a forecast run."""
    return forecasts.agg(
        F.countDistinct("cohort_id").alias("cohorts"),
        F.countDistinct("metric").alias("metrics"),
        F.countDistinct(F.when(F.col("is_future"), F.col("ds"))).alias("future_weeks"),
        F.count(F.lit(1)).alias("rows"),
    )
