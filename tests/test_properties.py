"""Property checks against pandas on generated columns with NaN, nulls, ties
and constant values."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskframe.operators import profile as prof

values = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 1.0, 2.5, -3.0]),
                   st.floats(min_value=-1e6, max_value=1e6, allow_nan=False))
cats = st.one_of(st.none(), st.sampled_from(["a", "b", "B", "b ", "ç"]))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and not math.isnan(b) and math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)


@SETTINGS
@given(st.lists(values, min_size=1, max_size=40))
def test_summary_statistics_match_pandas(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = prof.summary_statistics(df, ["x"]).collect()[0]
    s = pd.Series([np.nan if x is None else x for x in xs], dtype=float).dropna()
    assert got["count"] == len(s)
    if len(s) == 0:
        assert got["mean"] is None and got["q50"] is None
        return
    assert _close(got["mean"], s.mean())
    assert _close(got["std"], s.std() if len(s) > 1 else None)
    for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
        assert _close(got[name], s.quantile(p))
    if len(s) >= 3:
        expected = 0.0 if s.std(ddof=0) == 0 else s.skew()
        assert _close(got["skew"], expected)
    if len(s) >= 4:
        expected = 0.0 if s.std(ddof=0) == 0 else s.kurt()
        assert _close(got["kurtosis"], expected)


@SETTINGS
@given(st.lists(st.tuples(values, cats), min_size=1, max_size=40))
def test_missing_and_category_metrics_match_pandas(spark, rows):
    df = spark.createDataFrame(list(rows), "x double, c string")
    miss = {r["column_name"]: r for r in prof.missing_values(df).collect()}
    xs = pd.Series([np.nan if x is None else x for x, _ in rows], dtype=float)
    assert miss["x"]["missing_count"] == int(xs.isna().sum())
    assert miss["c"]["missing_count"] == sum(c is None for _, c in rows)
    assert _close(miss["x"]["missing_pct"], xs.isna().mean())
    got = prof.categorical_metrics(df, ["c"]).collect()[0]
    counts = pd.Series([c for _, c in rows if c is not None]).value_counts()
    assert got["num_categories"] == len(counts)
    if len(counts):
        p = counts / counts.sum()
        assert _close(got["top_category_pct"], p.max())
        assert _close(got["entropy"], float(-(p * np.log(p)).sum()))
    else:
        assert got["top_category_pct"] is None and got["entropy"] is None


def test_constant_and_tiny_columns(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,), (5.0,)], "x double")
    got = prof.summary_statistics(df, ["x"]).collect()[0]
    assert got["skew"] == 0.0 and got["kurtosis"] == 0.0 and got["std"] == 0.0
    one = prof.summary_statistics(spark.createDataFrame([(1.0,)], "x double"), ["x"]).collect()[0]
    assert one["std"] is None and one["skew"] is None and one["q25"] == pytest.approx(1.0)
