"""k-means for many fits at once: every restart, every k and every group of points share each pass.

The fits start from centres that have settled on at most ``START_POINTS``
different points per group. Each pass over the points then moves the centres
of all fits that have not settled yet: tasks add up the points nearest to each
centre, and only these sums, one row per centre, leave them. With few
points the first pass only confirms the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START_POINTS = 4096
MOST_PASSES = 10_000
TOLERANCE = 1e-9  # a fit has settled once no coordinate of a centre moves by more


@dataclass
class Fit:
    group: int
    k: int  # as asked for; there are fewer centres when the group has fewer different points
    restart: int
    centers: np.ndarray
    inertia: float = np.inf
    full: bool = True  # no centre without points
    settled: bool = False

    def rank(self) -> tuple:
        return not self.full, float(f"{self.inertia:.9g}"), self.restart


def _nearest(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distance = ((x[:, None] - centers) ** 2).sum(axis=2)
    nearest = distance.argmin(axis=1)
    return nearest, distance[np.arange(len(x)), nearest]


def _start(x: np.ndarray, weight: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Centres drawn far from each other, then moved until they settle on these points."""
    centers = x[rng.choice(len(x), p=weight / weight.sum())][None]
    while len(centers) < min(k, len(x)):
        chance = weight * _nearest(x, centers)[1]
        centers = np.vstack([centers, x[rng.choice(len(x), p=chance / chance.sum())]])
    for _ in range(MOST_PASSES):
        nearest, _ = _nearest(x, centers)
        size = np.bincount(nearest, weight, len(centers))
        sums = np.column_stack([np.bincount(nearest, weight * c, len(centers)) for c in x.T])
        moved = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centers)
        done = np.abs(moved - centers).max() <= TOLERANCE
        centers = moved
        if done:
            break
    return centers


def _starts(points: DataFrame, features: list[str], ks: list[int], restarts: int, seed: int) -> list[Fit]:
    """One start per group, k and restart, from different points picked by the hash of a student's id.

    Coordinates may differ in their last digits between runs; ids do not.
    """
    different = points.groupBy("group", *features).agg(F.count(F.lit(1)).cast("double").alias("weight"), F.min("student_id").alias("first_id"))
    order = Window.partitionBy("group").orderBy(F.xxhash64("first_id"), "first_id")
    picked = different.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= START_POINTS)

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        x, weight = np.column_stack([table.column(f) for f in features]), table.column("weight").to_numpy()
        fits = [(k, r, _start(x, weight, k, np.random.default_rng([seed, k, r])).tobytes()) for k in ks for r in range(restarts)]
        return pa.table([pa.array([table.column("group")[0].as_py()] * len(fits), pa.int32()), *map(pa.array, zip(*fits, strict=True))], ["group", "k", "restart", "centers"])

    found = picked.groupBy("group").applyInArrow(run, "group int, k long, restart long, centers binary").collect()  # a row per fit
    return [Fit(r["group"], r["k"], r["restart"], np.frombuffer(r["centers"]).reshape(-1, len(features))) for r in found]


def _by_group(batch: pa.RecordBatch, features: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each group in the batch with the places and the coordinates of its points."""
    groups = batch.column("group").to_numpy()
    x = np.column_stack([batch.column(f).to_numpy() for f in features])
    for group in np.unique(groups):
        at = np.flatnonzero(groups == group)
        yield int(group), at, x[at]


def _move(points: DataFrame, features: list[str], fits: list[Fit]) -> None:
    """One pass: move the centres of all ``fits`` to the mean of their points."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(f.centers), len(features) + 2)) for f in fits]  # points, squared distances, coordinates
        for batch in batches:
            for group, _, x in _by_group(batch, features):
                for fit, total in zip(fits, totals, strict=True):
                    if fit.group == group:
                        nearest, distance = _nearest(x, fit.centers)
                        total += np.column_stack([np.bincount(nearest, c, len(total)) for c in (np.ones(len(x)), distance, *x.T)])
        number = np.repeat(np.arange(len(fits)), [len(t) for t in totals])
        center = np.concatenate([np.arange(len(t)) for t in totals])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (number, center, *np.concatenate(totals).T)], ["fit", "center", *names])

    names = ["size", "cost", *(f"sum{i}" for i in range(len(features)))]
    parts = points.select("group", *features).mapInArrow(run, f"fit long, center long, {', '.join(f'{n} double' for n in names)}")
    sums = parts.groupBy("fit", "center").agg(*(F.sum(n).alias(n) for n in names)).collect()  # a row per centre
    table = np.array(sorted(map(tuple, sums)))
    for number, fit in enumerate(fits):
        size, cost, totals = np.split(table[table[:, 0] == number, 2:], [1, 2], axis=1)
        moved = np.where(size > 0, totals / np.maximum(size, 1), fit.centers)
        fit.settled = bool(np.abs(moved - fit.centers).max() <= TOLERANCE)
        fit.centers, fit.inertia, fit.full = moved, float(cost.sum()), bool((size > 0).all())


def best_fits(points: DataFrame, features: list[str], ks: list[int], restarts: int, seed: int) -> list[Fit]:
    """The fit with the least inertia for each group and k.

    ``points`` have an int column group and the features; they are read once
    per pass, so they should be materialised. A fit that leaves a centre
    without points loses to any that does not.
    """
    fits = _starts(points, features, ks, restarts, seed)
    for _ in range(MOST_PASSES):
        moving = [f for f in fits if not f.settled]
        if not moving:
            break
        _move(points, features, moving)
    else:
        raise RuntimeError(f"k-means has not settled after {MOST_PASSES} passes")
    best: dict[tuple[int, int], Fit] = {}
    for fit in sorted(fits, key=Fit.rank):
        best.setdefault((fit.group, fit.k), fit)
    return [best[key] for key in sorted(best)]


def assign(points: DataFrame, features: list[str], fits: list[Fit]) -> DataFrame:
    """The nearest centre of every point under each fit of its group: student_id, group, k and cluster_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, at, x in _by_group(batch, features):
                for fit in fits:
                    if fit.group == group:
                        known = [pa.array(np.full(len(at), v, np.int32)) for v in (group, fit.k)]
                        nearest = pa.array(_nearest(x, fit.centers)[0].astype(np.int32))
                        yield pa.RecordBatch.from_arrays([batch.column("student_id").take(pa.array(at)), *known, nearest], ["student_id", "group", "k", "cluster_id"])

    return points.select("student_id", "group", *features).mapInArrow(run, "student_id long, group int, k int, cluster_id int")
