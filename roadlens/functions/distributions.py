"""Probabilities that Spark has no built-in function for, computed on Arrow batches."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens.session import ship_library


def beta_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The continued fraction of the incomplete beta function, by Lentz's method."""
    tiny = 1e-300
    result = c = np.ones_like(x)
    d = 1 / (1 - (a + b) * x / (a + 1))
    result = d.copy()
    step = 0
    change = np.full_like(x, 2.0)
    while (np.abs(change - 1) > 1e-15).any() and step < 100_000:
        step += 1
        even = step * (b - step) * x / ((a + 2 * step - 1) * (a + 2 * step))
        odd = -(a + step) * (a + b + step) * x / ((a + 2 * step) * (a + 2 * step + 1))
        change = np.ones_like(x)
        for term in (even, odd):
            d, c = 1 + term * d, 1 + term / c
            d, c = 1 / np.where(d == 0, tiny, d), np.where(c == 0, tiny, c)
            change = change * (c * d)
        result = result * change
    return result


def binomial_upper(successes: np.ndarray, trials: np.ndarray, share: np.ndarray) -> np.ndarray:
    """The probability of at least ``successes`` in ``trials``, each succeeding with probability ``share``."""
    result = np.where((successes <= 0) | (share >= 1), 1.0, 0.0)
    open_ = (successes > 0) & (share > 0) & (share < 1) & (successes <= trials)
    a, x = successes[open_].astype(float), share[open_].astype(float)
    b = trials[open_] - a + 1
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    front = np.exp(log_gamma(a + b) - log_gamma(a) - log_gamma(b) + a * np.log(x) + b * np.log1p(-x)) if len(a) else a
    # The fraction converges fast on the side of the mean where the tail is the smaller part.
    direct = x < (a + 1) / (a + b + 2)
    first, second, at = np.where(direct, a, b), np.where(direct, b, a), np.where(direct, x, 1 - x)
    part = front * beta_fraction(first, second, at) / first if len(a) else a
    result[open_] = np.clip(np.where(direct, part, 1 - part), 0, 1)
    return result


def binomial_upper_tail(successes: Column, trials: Column, share: Column) -> Column:
    """``binomial_upper`` of three columns."""
    ship_library()

    @F.pandas_udf("double")
    def tail(k: pd.Series, n: pd.Series, p: pd.Series) -> pd.Series:
        return pd.Series(binomial_upper(k.to_numpy(), n.to_numpy(), p.to_numpy()))

    return tail(successes, trials, share)
