"""Kernel density against the direct sum over all values, in relative terms down to its thinnest tails."""

from __future__ import annotations

import numpy as np

from riskframe.operators.profile import kde


def test_equals_the_sum_over_all_values(spark):
    rng = np.random.default_rng(0)
    values = np.concatenate([rng.normal(size=3000), np.full(500, 2.5), rng.pareto(1.5, 500) * 3])
    rows = [("a", float(v)) for v in values] + [("b", 1.0), ("b", 1.0), ("c", 3.0), ("a", None)]
    found = sorted((r.point, r.x, r.density) for r in kde(spark.createDataFrame(rows, "column_name string, value double")).collect())
    assert len(found) == 200  # columns b and c have no spread
    h = values.std(ddof=1) * len(values) ** -0.2
    direct = [np.exp(-0.5 * ((x - values) / h) ** 2).sum() / (len(values) * h * np.sqrt(2 * np.pi)) for _, x, _ in found]
    np.testing.assert_allclose([d for *_, d in found], direct, rtol=1e-9, atol=1e-300)
