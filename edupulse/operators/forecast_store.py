"""The engagement forecast store: applying forecast runs, listing and charting them.

A forecast run writes the forecasts of some cohorts. Applying a run deletes
every stored forecast of the cohorts it carries (all metrics) and inserts
its rows, so after all runs each cohort holds exactly the rows of the latest
run that carried it. Instead of replaying runs one by one, the final store
is computed in one pass: pick the winning run per cohort from a table with
one row per (cohort, run), then semi-join the run rows to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupulse.functions.positions import with_position

FORECAST_METRICS = ["avg_logins", "avg_time_min", "avg_quiz_pass_rate", "dropout_risk_p50"]

STORE_COLUMNS = [
    "cohort_id", "cohort_name", "metric", "ds", "yhat", "yhat_lower", "yhat_upper", "is_future", "created_at", "run_id",
]


def replace_cohort_forecasts(runs: DataFrame) -> DataFrame:
    """The final forecast store after applying every run in (created_at, run_id) order."""
    carried = runs.groupBy("cohort_id", "run_id").agg(F.max("created_at").alias("created_at"))
    winner = carried.groupBy("cohort_id").agg(
        F.max(F.struct("created_at", "run_id")).getField("run_id").alias("run_id")
    )
    kept = runs.join(winner, ["cohort_id", "run_id"], "left_semi")
    return kept.dropDuplicates(["cohort_id", "metric", "ds"]).select(*STORE_COLUMNS)


def list_forecasts(
    store: DataFrame,
    cohort_id: int | None = None,
    metric: str | None = None,
    future_only: bool = True,
) -> DataFrame:
    """Stored forecasts, optionally for one cohort and metric, numbered in (cohort, metric, date) order."""
    rows = store
    if cohort_id is not None:
        rows = rows.filter(F.col("cohort_id") == F.lit(cohort_id))
    if metric is not None:
        rows = rows.filter(F.col("metric") == F.lit(metric))
    if future_only:
        rows = rows.filter(F.col("is_future"))
    rows = rows.select("cohort_id", "cohort_name", "metric", "ds", "yhat", "yhat_lower", "yhat_upper", "is_future")
    numbered = with_position(rows, ["cohort_id", "metric", "ds"], name="row_num")
    return numbered.withColumn("row_num", (F.col("row_num") + 1).cast("int"))


def forecast_timeline(series: DataFrame, store: DataFrame) -> DataFrame:
    """Observed weekly history of each cohort metric followed by its stored future forecasts."""
    stack = ", ".join(f"'{m}', {m}" for m in FORECAST_METRICS)
    history = series.select(
        F.col("cohort_id").cast("int").alias("cohort_id"),
        "ds",
        F.expr(f"stack({len(FORECAST_METRICS)}, {stack}) AS (metric, y)"),
    ).filter(F.col("y").isNotNull())
    history = history.select(
        "cohort_id", "metric", "ds", F.lit("history").alias("kind"), F.col("y").cast("double").alias("y"),
        F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
    )
    future = store.filter(F.col("is_future")).select(
        "cohort_id", "metric", "ds", F.lit("forecast").alias("kind"), F.col("yhat").alias("y"),
        F.col("yhat_lower").alias("lower"), F.col("yhat_upper").alias("upper"),
    )
    return history.unionByName(future)
