"""Global running totals and exact quantiles against pandas / NumPy, with
groups that span partitions and Arrow batches."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from pyspark.sql import functions as F

from riskframe.operators.ranking import exact_quantiles, running_totals


@pytest.fixture
def small_batches(spark):
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)


def test_running_totals_match_pandas(spark, small_batches):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"g": rng.choice(["a", "b", "c"], 500), "k": rng.permutation(500),
                        "w": rng.integers(0, 5, 500)})
    out = running_totals(spark.createDataFrame(pdf), ["g"], ["k"], ["w"], num_partitions=6).toPandas()
    expected = pdf.sort_values(["g", "k"]).assign(cum_w=lambda d: d.groupby("g")["w"].cumsum())
    merged = out.merge(expected, on=["g", "k", "w"], suffixes=("", "_exp"))
    assert len(merged) == 500 and (merged["cum_w"] == merged["cum_w_exp"]).all()
    desc = running_totals(spark.createDataFrame(pdf), [], ["k"], ["w"], num_partitions=4,
                          descending=True).toPandas()
    exp_desc = pdf.sort_values("k", ascending=False).assign(cum_w=lambda d: d["w"].cumsum())
    m2 = desc.merge(exp_desc, on=["g", "k", "w"], suffixes=("", "_exp"))
    assert (m2["cum_w"] == m2["cum_w_exp"]).all()


def test_exact_quantiles_match_numpy(spark, small_batches):
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.integers(0, 50, 300).astype(float), [np.nan] * 5])
    other = rng.normal(size=41)
    rows = [("x", None if np.isnan(v) else float(v)) for v in values] + [("y", float(v)) for v in other]
    df = spark.createDataFrame(rows, "column_name string, value double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    rows_out = exact_quantiles(df, probs).collect()
    got = {(r["column_name"], round(r["p"], 6)): r["value"] for r in rows_out}
    for name, data in (("x", values[~np.isnan(values)]), ("y", other)):
        for p in probs:
            assert got[(name, round(p, 6))] == pytest.approx(np.quantile(data, p), rel=1e-12, abs=1e-12)


def test_value_counts_ranks(spark):
    from riskframe.operators.profile import value_counts
    rows = [("a", "x"), ("a", "y"), ("b", "x"), ("b", "x"), ("c", None), ("a", "x")]
    df = spark.createDataFrame(rows, "g string, h string")
    got = sorted(tuple(r) for r in value_counts(df, ["g", "h"]).collect())
    assert got == sorted([("g", "a", 3, 0.5, 1), ("g", "b", 2, 2 / 6, 2), ("g", "c", 1, 1 / 6, 3),
                          ("h", "x", 4, 0.8, 1), ("h", "y", 1, 0.2, 2)])


def test_spearman_of_a_constant_column_is_null_at_any_size(spark):
    from riskframe.operators.profile import corr_spearman
    df = spark.range(3_000_001).select((F.col("id") % 1000).cast("double").alias("a"), F.lit(7.0).alias("b"))
    got = {(r.col_a, r.col_b): r["corr"] for r in corr_spearman(df, ["a", "b"]).collect()}
    assert got[("a", "b")] is None and got[("b", "a")] is None and got[("a", "a")] == 1.0
