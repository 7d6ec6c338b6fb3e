"""Kendall tau-b: the distributed computation against a brute-force pair count,
with chunks and partitions small enough that every path is exercised."""

from __future__ import annotations

import math

import numpy as np
import pytest

from riskframe.operators.kendall import kendall_tau_b, knight_s


def _brute(a, b):
    n = len(a)
    s = ta = tb = 0
    for i in range(n):
        for j in range(i + 1, n):
            s += np.sign(a[i] - a[j]) * np.sign(b[i] - b[j])
            ta += a[i] == a[j]
            tb += b[i] == b[j]
    n0 = n * (n - 1) // 2
    den = math.sqrt((n0 - ta) * (n0 - tb))
    return int(s), (s / den if n >= 2 and den > 0 else None)


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_distributed_tau_matches_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    n = 300
    a = rng.integers(0, 40, n).astype(float)
    b = (a * 0.5 + rng.integers(0, 25, n)).astype(float)
    b[:30] = 7.0  # a heavily repeated value
    a[10:20] = 3.0
    rows = [(float(x), float(y)) for x, y in zip(a, b)] + [(None, 1.0), (2.0, None)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = kendall_tau_b(df, "a", "b", chunk_points=7, num_partitions=5).collect()[0]
    s, tau = _brute(a, b)
    assert got["n"] == n
    assert int(got["s"]) == s
    assert got["tau_b"] == pytest.approx(tau, rel=1e-12)


def test_constant_side_gives_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    assert kendall_tau_b(df, "a", "b").collect()[0]["tau_b"] is None


def test_knight_handles_weights():
    x = np.array([1.0, 2.0, 2.0, 3.0])
    y = np.array([1.0, 3.0, 2.0, 2.0])
    w = np.array([2, 1, 3, 1])
    xs, ys = np.repeat(x, w), np.repeat(y, w)
    s = sum(np.sign(xs[i] - xs[j]) * np.sign(ys[i] - ys[j]) for i in range(len(xs)) for j in range(i + 1, len(xs)))
    assert knight_s(x, y, w) == s
