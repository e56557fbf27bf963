"""The crash model against a likelihood written out term by term; counts are made up for the test."""

import math

import numpy as np
import pytest

from roadlens.plans import segment_safety
from roadlens.plans.segment_safety import CrashModel, fit_crash_model, log_likelihood, rank_segments

SEGMENTS = "ROAD_SEG_ID long, n_crashes long, travel double"


def plain_likelihood(y, m, a, b, k):
    total = 0.0
    for count, travel in zip(y, m):
        mean = math.exp(a + b * math.log(travel))
        total += sum(math.log1p(k * j) for j in range(count)) + count * math.log(mean)
        total -= (count + 1 / k) * math.log1p(k * mean) if k else mean
    return total


def made_up_counts(k, size=400):
    draw = np.random.default_rng(3)
    travel = np.exp(draw.normal(0, 1.5, size))
    mean = 4 * travel**0.8
    return draw.poisson(mean * draw.gamma(1 / k, k, size) if k else mean), travel


@pytest.mark.parametrize("k", [0.0, 1e-7, 1e-3, 0.3, 20.0])
def test_likelihood_and_its_derivatives(k):
    y, m = np.array([0, 1, 29, 30, 31, 700, 5000]), np.array([0.1, 2.0, 30.0, 1.0, 9.0, 600.0, 4000.0])
    at = [0.3, 0.9, k]
    sums = log_likelihood(y.astype(float), np.log(m), CrashModel(*at))
    assert sums[0] == pytest.approx(plain_likelihood(y, m, *at), rel=1e-7 if k == 1e-7 else 1e-11)
    # The second derivatives are those of the first, and the first those of the value.
    places = {0: (1, 2, 3), 1: (4, 5, 6), 2: (5, 7, 8), 3: (6, 8, 9)}
    for i in range(3):
        h = 1e-5 * (max(at[2], 1e-6) if i == 2 else 1)
        up, down = ([v + s * h * (i == j) for j, v in enumerate(at)] for s in (1, -1))
        if min(down) < 0:
            continue
        ends = [log_likelihood(y.astype(float), np.log(m), CrashModel(*p)) for p in (up, down)]
        for of, by in places.items():
            if i == 2 and k == 1e-7 and of == 0:
                continue  # the change is lost in rounding
            assert (ends[0][of] - ends[1][of]) / (2 * h) == pytest.approx(sums[by[i]], rel=2e-4, abs=1e-3)


@pytest.mark.parametrize("k", [0.0, 0.05, 1.5])
def test_no_other_model_is_likelier(spark, k):
    y, m = made_up_counts(k)
    rows = spark.createDataFrame([(i, int(c), float(t)) for i, (c, t) in enumerate(zip(y, m))], SEGMENTS)
    model = fit_crash_model(rows)
    best = plain_likelihood(y, m, model.a, model.b, model.k)
    for da in (-1e-3, 0, 1e-3):
        for db in (-1e-3, 0, 1e-3):
            for factor in (0.5, 0.99, 1, 1.01, 3):
                other = model.k * factor if model.k else (factor - 0.5) * 1e-3
                assert plain_likelihood(y, m, model.a + da, model.b + db, other) <= best + 1e-7
    assert abs(model.k - k) < 0.05 + 0.3 * k and abs(model.b - 0.8) < 0.15


@pytest.mark.parametrize(
    "rows",
    [[], [(1, 0, 2.0), (2, 0, 3.0)], [(1, 4, 2.0), (2, 3, 2.0)], [(1, 0, 1.0), (2, 0, 2.0), (3, 5, 3.0)]],
    ids=["no segments", "no crashes", "equal travel", "crashes at one end only"],
)
def test_no_ranking_without_a_single_best_model(spark, rows):
    ranked = rank_segments(spark.createDataFrame(rows, SEGMENTS))
    assert ranked.columns[-4:] == ["predicted", "expected", "risk_ratio", "safety_rank"] and ranked.count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_ranking_keeps_its_laws(spark, folder, request):
    rows = segment_safety.segment_safety_ranking(spark, request.getfixturevalue(folder)).collect()
    rows.sort(key=lambda r: (-r.risk_ratio, r.ROAD_SEG_ID))
    assert [r.safety_rank for r in rows] == list(range(1, len(rows) + 1)) and rows
    for r in rows:
        low, high = sorted((r.n_crashes, r.predicted))
        assert low * (1 - 1e-12) <= r.expected <= high * (1 + 1e-12)
