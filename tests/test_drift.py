"""Population stability index against a NumPy brute force."""

from __future__ import annotations

import numpy as np
import pytest

from riskframe.operators.drift import population_stability


def _psi(ref, now, floor=1e-4):
    r = ref[~np.isnan(ref)]
    edges = np.unique([np.quantile(r, i / 10) for i in range(1, 10)])

    def bins(x):
        out = np.where(np.isnan(x), -1, np.searchsorted(edges, np.nan_to_num(x), side="left"))
        return out

    rb, nb = bins(ref), bins(now)
    total = 0.0
    for b in set(rb) | set(nb):
        e = max((rb == b).mean(), floor)
        a = max((nb == b).mean(), floor)
        total += (a - e) * np.log(a / e)
    return total


def test_psi_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    ref = rng.normal(size=400).round(2)
    ref[:7] = np.nan
    now1 = rng.normal(loc=0.3, size=300).round(2)
    now2 = np.concatenate([rng.normal(size=100).round(2), [np.nan] * 20, [50.0] * 5])
    rows_ref = [(None if np.isnan(v) else float(v),) for v in ref]
    rows_now = [("w1", None if np.isnan(v) else float(v)) for v in now1] + \
               [("w2", None if np.isnan(v) else float(v)) for v in now2]
    got = population_stability(spark.createDataFrame(rows_ref, "x double"),
                               spark.createDataFrame(rows_now, "week string, x double"), ["x"], "week").collect()
    got = {r["week"]: r for r in got}
    assert got["w1"]["rows"] == 300 and got["w2"]["rows"] == 125
    assert got["w1"]["psi"] == pytest.approx(_psi(ref, now1), rel=1e-9)
    assert got["w2"]["psi"] == pytest.approx(_psi(ref, now2), rel=1e-9)
