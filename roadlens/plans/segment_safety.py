"""Road segments ranked by how much more dangerous they are than their traffic explains.

The empirical Bayes method: a negative binomial model learns from all segments how many crashes belong to an
amount of travel and how much segments of equal travel differ. A segment's own count then moves that expectation
the more, the more travel stands behind it, so one crash on a quiet lane does not put it on top.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.ranking import global_ranks
from roadlens.plans.roads import exposed_segments
from roadlens.session import job_dir, ship_library
from roadlens.sources import read_table


@dataclass(frozen=True)
class CrashModel:
    """Crashes are negative binomial with mean ``exp(a + b * ln(travel))`` and variance ``mean + k * mean ** 2``."""

    a: float
    b: float
    k: float


#: Terms of a sum over counts that are added one by one; the rest follows from its integral.
DIRECT_TERMS = 30
MAX_STEPS = 200


def _near_zero(z: np.ndarray, coefficient: Callable[[int], float], formula: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``formula`` of ``z``, or its alternating power series where ``z`` is so small that the formula cancels out."""
    small = z < 0.05
    series = sum(coefficient(n) * np.where(small, -z, 0.0) ** n for n in range(14))
    return np.where(small, series, formula(np.where(small, 1.0, z)))


def _mean_log(z: np.ndarray) -> np.ndarray:
    return _near_zero(z, lambda n: 1 / (n + 1), lambda z: np.log1p(z) / z)


def _log_gap(z: np.ndarray) -> np.ndarray:
    return _near_zero(z, lambda n: 1 / (n + 2), lambda z: (1 - np.log1p(z) / z) / z)


def _log_excess(z: np.ndarray) -> np.ndarray:
    return _near_zero(z, lambda n: (n + 1) / (n + 2), lambda z: (np.log1p(z) / z - 1 / (1 + z)) / z)


def count_sums(y: np.ndarray, k: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every count ``y``, the sum of ``ln(1 + k * j)`` over ``0 <= j < y``, and its derivatives by ``k``.

    The Euler-Maclaurin formula takes the place of all but the first terms, so a busy segment costs no more
    than a quiet one.
    """
    value, first, second = (np.zeros(len(y)) for _ in range(3))
    for j in range(DIRECT_TERMS):
        more = y > j
        value += more * np.log1p(k * j)
        first += more * (j / (1 + k * j))
        second -= more * (j / (1 + k * j)) ** 2

    def upto(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        z, d = k * x, 1 + k * x
        cubic = _near_zero(z, lambda n: (n + 1) / (n + 3), lambda z: (1 + 1 / (1 + z) - 2 * np.log1p(z) / z) / z**2)
        return (
            x * (d * _mean_log(z) - 1) - np.log1p(z) / 2 + k / d / 12 - (k / d) ** 3 / 360,
            x**2 * _log_gap(z) - x / d / 2 + 1 / d**2 / 12 - k**2 / d**4 / 120,
            -(x**3) * cubic + (x / d) ** 2 / 2 - x / d**3 / 6,
        )

    start = np.full(len(y), float(DIRECT_TERMS))
    parts = zip((value, first, second), upto(np.maximum(y, start)), upto(start))
    return tuple(total + end - begin for total, end, begin in parts)


def log_likelihood(y: np.ndarray, x: np.ndarray, model: CrashModel) -> np.ndarray:
    """The logarithm of the likelihood of counts ``y`` at log travel ``x``, without the part that no model changes.

    Ten sums over the rows: the value, its three derivatives by a, b and k, and the six second derivatives
    aa, ab, ak, bb, bk and kk.
    """
    k = model.k
    log_mean = model.a + model.b * x
    mean = np.exp(log_mean)
    z = k * mean
    value, by_k, by_kk = count_sums(y, k)
    value = value + y * (log_mean - np.log1p(z)) - mean * _mean_log(z)
    by_k = by_k + mean**2 * _log_excess(z) - y * mean / (1 + z)
    bend = _near_zero(
        z, lambda n: -(n + 1) * (n + 2) / (n + 3), lambda z: (1 / (1 + z) ** 2 - 2 * (np.log1p(z) / z - 1 / (1 + z)) / z) / z
    )
    by_kk = by_kk + mean**3 * bend + y * (mean / (1 + z)) ** 2
    by_a = (y - mean) / (1 + z)
    by_aa = -mean * (1 + k * y) / (1 + z) ** 2
    by_ak = -(y - mean) * mean / (1 + z) ** 2
    rows = (value, by_a, by_a * x, by_k, by_aa, by_aa * x, by_ak, by_aa * x * x, by_ak * x, by_kk)
    return np.array([r.sum() for r in rows])


def _totals(segments: DataFrame, model: CrashModel) -> np.ndarray:
    """``log_likelihood`` over all ``segments``: each task sends back one row of sums per batch."""
    names = [f"s{i}" for i in range(10)]

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            sums = log_likelihood(part["n_crashes"].to_numpy(float), np.log(part["travel"].to_numpy()), model)
            yield pd.DataFrame([sums], columns=names)

    sums = segments.select("n_crashes", "travel").mapInPandas(batches, ", ".join(f"{n} double" for n in names))
    return np.array(sums.agg(*(F.sum(n) for n in names)).first(), dtype=float)


def fit_crash_model(segments: DataFrame) -> CrashModel | None:
    """The model of greatest likelihood for ``segments`` (n_crashes, travel), or None if no single one is best.

    Newton's method with one pass over the segments per step. No model is best if there are no crashes, or if
    the segments with crashes all have the same travel and no others lie on one side of it.
    """
    ship_library()
    crashed = F.when(F.col("n_crashes") > 0, F.col("travel"))
    ends = segments.agg(
        F.min("travel").alias("least"), F.max("travel").alias("most"), F.min(crashed).alias("least_crashed"),
        F.max(crashed).alias("most_crashed"), F.log(F.sum("n_crashes") / F.sum("travel")).alias("log_rate"),
    ).first()
    if ends.least_crashed is None:
        return None
    if ends.least_crashed == ends.most_crashed and ends.least_crashed in (ends.least, ends.most):
        return None

    at = np.array([ends.log_rate, 1.0, 1.0])
    sums = _totals(segments, CrashModel(*at))
    for _ in range(MAX_STEPS):
        slope = sums[1:4]
        bend = -np.array([[sums[4], sums[5], sums[6]], [sums[5], sums[7], sums[8]], [sums[6], sums[8], sums[9]]])
        free = np.array([True, True, at[2] > 0 or slope[2] > 0])
        # Where the likelihood curves upwards, the size of the curve still gives a step uphill.
        sizes, axes = np.linalg.eigh(bend[np.ix_(free, free)])
        step = np.zeros(3)
        step[free] = axes @ ((axes.T @ slope[free]) / np.maximum(np.abs(sizes), 1e-12 * np.abs(sizes).max()))
        step *= min(1.0, 3 / np.abs(step[:2]).max()) if step[:2].any() else 1.0
        done = np.abs(step).max() <= 1e-9 * max(1.0, np.abs(at).max())
        while True:
            new = at + step
            new[2] = max(0.0, new[2])
            new_sums = _totals(segments, CrashModel(*new))
            if new_sums[0] >= sums[0] - 1e-12 * abs(sums[0]) or np.abs(step).max() < 1e-12:
                break
            step /= 4
        at, sums = new, new_sums
        if done:
            return CrashModel(*(float(v) for v in at))
    raise RuntimeError(f"the crash model did not settle in {MAX_STEPS} steps")


def rank_segments(segments: DataFrame) -> DataFrame:
    """``segments`` (ROAD_SEG_ID, n_crashes, travel) with predicted and expected crashes, their ratio and its rank."""
    path = f"{job_dir(segments.sparkSession, 'segment_safety')}/segments"
    segments.write.parquet(path)  # read once per step of the fit
    segments = segments.sparkSession.read.parquet(path)
    model = fit_crash_model(segments)
    if model is None:
        segments, model = segments.limit(0), CrashModel(0.0, 0.0, 0.0)
    predicted, crashes = F.col("predicted"), F.col("n_crashes")
    rated = (
        segments.withColumn("predicted", F.exp(model.a + model.b * F.log("travel")))
        .withColumn("expected", (predicted + model.k * predicted * crashes) / (1 + model.k * predicted))
        .withColumn("risk_ratio", F.col("expected") / predicted)
    )
    return global_ranks(rated, "risk_ratio", ["ROAD_SEG_ID"], dense_col=None, row_col="safety_rank")


def segment_safety_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road segments by how much more dangerous they are than their traffic explains."""
    exposed = exposed_segments(*(read_table(spark, data_dir, t) for t in ("crashes", "crash_roads", "road_traffic")))
    segments = exposed.where("ROAD_CLASS IS NOT NULL").groupBy("ROAD_SEG_ID")
    return rank_segments(segments.agg(F.sum("n_crashes").alias("n_crashes"), F.sum("travel").alias("travel")))
