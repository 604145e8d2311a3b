"""Cohort engagement forecasts: series preparation, fitting, backtests.

Each cohort metric is a short weekly series. The series are built with
Spark (one aggregation of the weekly table), then ``applyInPandas`` hands
each (cohort, metric) series to one task: a series holds one point per
week, so a group is bounded by the number of weeks however many students a
cohort has.

The model is additive: a piecewise-linear trend with changepoints spread over
the first 80% of the history, plus yearly Fourier terms. The prior scale of
each metric says how far changepoints and yearly terms may go. A history
covers only part of a year in most cohorts, so the yearly terms are fewer and
held closer to zero the less of two years it covers. Weekly means of small
groups jump now and then; the fit is repeated with less weight on points far
from it, so single odd weeks do not bend it. The 80% interval is the spread
of the residuals times the normal quantile, wider with the distance to the
history.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edupulse.operators.forecast_store import FORECAST_METRICS

# Prior scales per metric: (changepoint, seasonality).
PRIOR_SCALES = {
    "avg_logins": (0.05, 10.0),
    "avg_time_min": (0.05, 10.0),
    "avg_quiz_pass_rate": (0.01, 5.0),
    "dropout_risk_p50": (0.10, 10.0),
}

HORIZON = 4
MIN_COHORT_WEEKS = 8
MIN_POINTS = 6
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
YEARLY_ORDER = 10
YEAR_DAYS = 365.25
# Prior scale of the whole history's slope, and of yearly terms per unit of their metric's scale
# when the history covers two years.
SLOPE_SCALE = 0.2
YEARLY_SHARE = 0.03
# Refits with less weight on outliers, and the distance in spreads from which a point counts as one.
REFITS = 8
OUTLIER = 1.5
# Normal quantile of 0.9, for an 80% central interval.
Z_80 = 1.2815515655446004

FORECAST_SCHEMA = (
    "cohort_id int, metric string, ds date, yhat double, yhat_lower double, yhat_upper double, is_future boolean"
)
BACKTEST_SCHEMA = "cohort_id int, metric string, n_cutoffs int, mae double, rmse double, mape double"


def prepare_series(series: DataFrame) -> DataFrame:
    """Positive points of each cohort metric; short cohorts and short series are left out."""
    w_cohort = Window.partitionBy("cohort_id")
    rows = series.withColumn("_rows", F.count(F.lit(1)).over(w_cohort)).filter(F.col("_rows") >= MIN_COHORT_WEEKS)
    stack = ", ".join(f"'{m}', CAST({m} AS DOUBLE)" for m in FORECAST_METRICS)
    longer = rows.select(
        F.col("cohort_id").cast("int"), "ds", F.expr(f"stack({len(FORECAST_METRICS)}, {stack}) AS (metric, y)")
    ).filter(F.col("y").isNotNull() & (F.col("y") > 0))
    w_series = Window.partitionBy("cohort_id", "metric")
    return (
        longer.withColumn("_n", F.count(F.lit(1)).over(w_series))
        .filter(F.col("_n") >= MIN_POINTS)
        .select("cohort_id", "metric", "ds", "y")
    )


class TrendSeasonalityModel:
    """Piecewise-linear trend with changepoints plus yearly seasonality, fitted robustly to one series."""

    def __init__(self, changepoint_scale: float, seasonality_scale: float):
        self.changepoint_scale = changepoint_scale
        self.seasonality_scale = seasonality_scale

    def _terms(self, days: np.ndarray) -> np.ndarray:
        t = (days - self.first_day) / self.span
        angle = 2 * np.pi * np.outer(days, np.arange(1, self.yearly_order + 1)) / YEAR_DAYS
        return np.hstack([np.ones((len(t), 1)), t[:, None], np.maximum(t[:, None] - self.changepoints, 0), np.sin(angle), np.cos(angle)])

    def fit(self, days: np.ndarray, y: np.ndarray) -> "TrendSeasonalityModel":
        self.first_day, self.last_day = float(days.min()), float(days.max())
        self.span = max(self.last_day - self.first_day, 1.0)
        self.level = float(np.median(np.abs(y))) or 1.0
        covered = min(1.0, self.span / (2 * YEAR_DAYS))
        self.yearly_order = round(YEARLY_ORDER * covered)
        self.changepoints = np.linspace(0, CHANGEPOINT_RANGE, min(N_CHANGEPOINTS, int(len(days) * CHANGEPOINT_RANGE)) + 1)[1:]
        yearly_scale = self.seasonality_scale * YEARLY_SHARE * covered**2
        scales = np.array(
            [np.inf, SLOPE_SCALE] + [self.changepoint_scale] * len(self.changepoints) + [yearly_scale] * (2 * self.yearly_order)
        )
        terms, target = self._terms(days), y / self.level
        weight, self.spread = np.ones(len(days)), 0.1
        for _ in range(REFITS):
            weighted = terms.T * weight
            self.effects = np.linalg.solve(weighted @ terms + np.diag((self.spread / scales) ** 2 + 1e-9), weighted @ target)
            distance = np.abs(target - terms @ self.effects)
            self.spread = max(1.4826 * float(np.median(distance)), 1e-4)
            weight = 1 / np.maximum(distance / (OUTLIER * self.spread), 1) ** 2
        return self

    def predict(self, days: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        yhat = self._terms(days) @ self.effects
        weeks_ahead = np.maximum(days - self.last_day, 0.0) / 7
        width = Z_80 * self.spread * np.sqrt(1 + weeks_ahead / 4)
        return yhat * self.level, (yhat - width) * self.level, (yhat + width) * self.level


def _model_for(metric: str) -> TrendSeasonalityModel:
    cp, seas = PRIOR_SCALES.get(metric, (0.05, 10.0))
    return TrendSeasonalityModel(cp, seas)


def _days(ds: pd.Series) -> np.ndarray:
    return (pd.to_datetime(ds) - pd.Timestamp("1970-01-01")).dt.days.to_numpy(dtype=float)


def _forecast_group(pdf: pd.DataFrame, horizon: int) -> pd.DataFrame:
    pdf = pdf.sort_values("ds")
    metric = pdf["metric"].iloc[0]
    days = _days(pdf["ds"])
    model = _model_for(metric).fit(days, pdf["y"].to_numpy(dtype=float))
    future = days[-1] + 7.0 * np.arange(1, horizon + 1)
    all_days = np.concatenate([days, future])
    yhat, lo, hi = model.predict(all_days)
    ds = pd.to_datetime(all_days, unit="D").date
    return pd.DataFrame({
        "cohort_id": pdf["cohort_id"].iloc[0], "metric": metric, "ds": ds,
        "yhat": yhat, "yhat_lower": np.minimum(lo, yhat), "yhat_upper": np.maximum(hi, yhat),
        "is_future": all_days > days[-1],
    })


def forecast_series(points: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Fitted history and ``horizon`` weekly future rows of every series."""
    return points.groupBy("cohort_id", "metric").applyInPandas(
        lambda pdf: _forecast_group(pdf, horizon), FORECAST_SCHEMA
    )


def _cutoffs(days: np.ndarray, horizon: int) -> np.ndarray:
    """Days after which a forecast is tested: from the middle of the history on, every ``horizon`` weeks, at least four."""
    start = days[max(3 * horizon, len(days) // 2) - 1]
    return np.arange(start, days[-1], 7.0 * max(horizon, 4))


def _rnd(v: float) -> float:
    return float(np.rint(v * 10000.0) / 10000.0)


def _backtest_group(pdf: pd.DataFrame, horizon: int) -> pd.DataFrame:
    pdf = pdf.sort_values("ds")
    n = len(pdf)
    empty = pd.DataFrame(columns=["cohort_id", "metric", "n_cutoffs", "mae", "rmse", "mape"])
    if n < 2 * horizon + 4:
        return empty
    metric = pdf["metric"].iloc[0]
    days = _days(pdf["ds"])
    y = pdf["y"].to_numpy(dtype=float)
    errs, rel = [], []
    for cutoff in _cutoffs(days, horizon):
        known, tested = days <= cutoff, (days > cutoff) & (days <= cutoff + 7.0 * horizon)
        if tested.any():
            pred, _, _ = _model_for(metric).fit(days[known], y[known]).predict(days[tested])
            errs.append(pred - y[tested])
            rel.append((pred - y[tested]) / y[tested])
    if not errs:
        return empty
    e, r = np.concatenate(errs), np.concatenate(rel)
    return pd.DataFrame([{
        "cohort_id": pdf["cohort_id"].iloc[0], "metric": metric, "n_cutoffs": len(errs),
        "mae": _rnd(np.mean(np.abs(e))), "rmse": _rnd(np.sqrt(np.mean(e ** 2))), "mape": _rnd(np.mean(np.abs(r))),
    }])


def backtest_forecasts(points: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Rolling-origin errors of every series long enough to backtest."""
    return points.groupBy("cohort_id", "metric").applyInPandas(
        lambda pdf: _backtest_group(pdf, horizon), BACKTEST_SCHEMA
    )
