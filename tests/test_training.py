"""Training: the logistic objective's optimum, tree-model laws, boosted-tree
prefixes, cross-validation mechanics and the leaderboard, on rows built here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskframe.operators import training as tr


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    n = 400
    x1 = rng.normal(size=n) * 50 + 100
    x2 = rng.normal(size=n)
    x3 = rng.integers(0, 4, n).astype(float)
    logit = 0.03 * (x1 - 100) - 0.8 * x2
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = [(i, float(a), float(b) if i % 37 else None, float(c), int(t))
            for i, (a, b, c, t) in enumerate(zip(x1, x2, x3, y))]
    df = spark.createDataFrame(rows, "TransactionId long, x1 double, x2 double, x3 double, is_high_risk int")
    return df.withColumn("ingested_at", F.current_timestamp()).cache()


FEATURES = ["x1", "x2", "x3"]


def test_logistic_optimum_of_summed_loss(planted):
    model = tr.fit("logistic_regression", {"C": 1.0}, planted, FEATURES)
    prepared = model.stages[1].transform(model.stages[0].transform(planted)).toPandas()
    X = prepared[FEATURES].to_numpy()
    y = prepared["is_high_risk"].to_numpy()
    coef = dict(tr.coefficients(model, FEATURES))
    w = np.array([coef[f] for f in FEATURES])
    b = coef["__intercept__"]
    p = 1 / (1 + np.exp(-(X @ w + b)))
    grad_w = w + 1.0 * X.T @ (p - y)
    grad_b = np.sum(p - y)
    assert np.max(np.abs(grad_w)) < 1e-3 and abs(grad_b) < 1e-3


def test_tree_models_obey_their_laws(planted):
    for family in ("random_forest", "xgboost"):
        params = {"n_estimators": 20, "max_depth": 4}
        a = tr.probability(tr.fit(family, params, planted, FEATURES).transform(planted)).select(
            "TransactionId", "probability").orderBy("TransactionId").collect()
        b = tr.probability(tr.fit(family, params, planted, FEATURES).transform(planted)).select(
            "TransactionId", "probability").orderBy("TransactionId").collect()
        assert a == b
        probs = np.array([r["probability"] for r in a])
        assert probs.min() >= 0 and probs.max() <= 1
        scored = tr.probability(tr.fit(family, params, planted, FEATURES).transform(planted))
        assert tr.exact_auc(scored, "probability") > 0.5
        if family == "xgboost":
            pdf = scored.select("is_high_risk", "probability").toPandas()
            p, y = pdf["probability"].to_numpy(), pdf["is_high_risk"].to_numpy()
            assert p.min() > 0 and p.max() < 1
            loss = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
            share = y.mean()
            const = -np.mean(y * np.log(share) + (1 - y) * np.log(1 - share))
            assert loss < const


def test_boosted_prefix_equals_smaller_fit(planted):
    big = tr.fit("xgboost", {"n_estimators": 8, "max_depth": 3}, planted, FEATURES)
    small = tr.fit("xgboost", {"n_estimators": 4, "max_depth": 3}, planted, FEATURES)
    prefix = {r[0]: r[1] for r in tr.gbt_prefix_scores(big, planted, 4).select("TransactionId", "margin").collect()}
    direct = {r[0]: r[1][1] for r in small.transform(planted).select("TransactionId", "rawPrediction").collect()}
    assert prefix == pytest.approx(direct, abs=1e-12)


def test_grid_search_and_leaderboard_mechanics(planted):
    folded = tr.with_folds(planted, ["TransactionId"], k=3)
    sizes = {r["fold"]: r["count"] for r in folded.groupBy("fold").count().collect()}
    assert max(sizes.values()) - min(sizes.values()) <= 2
    grid = [{"n_estimators": n, "max_depth": d} for n in (3, 6) for d in (2, 3)]
    result = tr.grid_search("xgboost", folded, FEATURES, grid=grid, k=3)
    assert [p for p, _ in result.rows] == grid
    assert all(0 <= auc <= 1 for _, auc in result.rows)
    assert result.best == max(result.rows, key=lambda r: r[1])[0]
    with pytest.raises(ValueError):
        tr.leaderboard(["not_a_model"], planted, FEATURES)


def test_saved_model_scores_requests_as_before_saving(spark, planted, tmp_path):
    rows = planted.select(F.col("x1").alias("total_transaction_amount"), F.col("x2").alias("std_transaction_amount"),
                          F.col("x3").alias("Amount"), F.lit(None).cast("double").alias("Value"), tr.LABEL)
    model = tr.fit("logistic_regression", {"C": 1.0}, rows, rows.columns[:-1])
    model.write().save(str(tmp_path / "model"))
    # Made-up requests: the first two agree in all but the customer, the third lacks a figure.
    fields = ", ".join(f"{f} double" for f in tr.REQUEST_INPUTS)
    requests = spark.createDataFrame([(1, 7, 150.0, 1.0, 1.0, 0.2, *[None] * 4), (2, 8, 150.0, 1.0, 1.0, 0.2, *[None] * 4),
                                      (3, 9, None, 1.0, 1.0, 0.2, *[None] * 4)], f"request_id long, CustomerId long, {fields}")
    before = tr.score_requests(model, requests).orderBy("request_id").collect()
    after = tr.score_requests(PipelineModel.load(str(tmp_path / "model")), requests).orderBy("request_id").collect()
    assert before == after
    first, second, third = after
    assert first.risk_probability == second.risk_probability > third.risk_probability > 0
    assert all(r.risk_label == int(r.risk_probability > 0.5) for r in after)
