"""Approximate quantiles: every reported value is a column value whose rank
range lies within 0.001 n + 1 of p n; outlier counts are exact for the fences."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd

from riskframe.plans import profiling


def _values(data_root, column):
    tx = pd.read_parquet(os.path.join(data_root, "sf0.01", "transactions.parquet"), columns=[column])
    v = tx[column].astype(float).to_numpy()
    return np.sort(v[~np.isnan(v)])


def test_rank_error_bound(spark, data_root):
    got = profiling.approx_quantiles(spark, os.path.join(data_root, "sf0.01")).toPandas()
    for column, part in got.groupby("column_name"):
        v = _values(data_root, column)
        n = len(v)
        assert (part["count"] == n).all()
        assert part.sort_values("p")["value"].is_monotonic_increasing
        for p, value in zip(part["p"], part["value"]):
            lo = np.searchsorted(v, value, side="left") + 1
            hi = np.searchsorted(v, value, side="right")
            assert hi >= lo, "reported value is not a column value"
            target = p * n
            assert min(abs(r - target) for r in (lo, hi)) <= 0.001 * n + 1 or lo <= target <= hi


def test_outlier_counts_exact_for_reported_fences(spark, data_root):
    got = profiling.approx_outlier_metrics(spark, os.path.join(data_root, "sf0.01")).toPandas()
    rows = len(pd.read_parquet(os.path.join(data_root, "sf0.01", "transactions.parquet"), columns=["Amount"]))
    for r in got.itertuples():
        v = _values(data_root, r.column_name)
        iqr = r.q75 - r.q25
        assert r.lower_bound == r.q25 - 1.5 * iqr and r.upper_bound == r.q75 + 1.5 * iqr
        assert r.outlier_count == int(((v < r.lower_bound) | (v > r.upper_bound)).sum())
        assert abs(r.outlier_pct - r.outlier_count / rows) < 1e-15
