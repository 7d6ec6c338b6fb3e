"""Classifier training, tuning and evaluation.

Every model is one ``PipelineModel``: median fill, population scaling, vector
assembly and the classifier, so saving it keeps the preprocessing with the
model and serving applies exactly what training fitted. Families:

* ``logistic_regression``: L2 penalty on the summed log-loss with weight C
  (0.5 |w|^2 + C * sum loss); MLlib penalises the mean loss, so
  ``regParam = 1 / (C * n)`` with n the rows of that fit;
* ``random_forest``: bootstrap trees trying sqrt(features) per split;
  "unlimited" depth is 30;
* ``xgboost``: gradient-boosted trees on log-loss, learning rate 0.3.

Cross-validation uses class-balanced folds from the seeded ranking helper and
exact AUC (ties count half). A model with fewer boosting rounds is the first
rounds of the larger one, so all round counts come from one fit.
"""

from __future__ import annotations

import json
import time
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators.evaluation import classification_metrics, roc_auc
from riskframe.operators.logistic import Scaling, fit_folds, held_out_scores
from riskframe.operators.preprocess import MedianImputer, PopulationScaler
from riskframe.operators.sampling import stratified_folds, stratified_split
from riskframe.operators.trees import BORDERS, TrainingSet, TreesModel, boosted_trees, forests

FAMILIES = ["logistic_regression", "random_forest", "xgboost"]
LABEL = "is_high_risk"

# Search grids per family, in listed order (the first wins ties).
GRIDS = {
    "logistic_regression": [{"C": c} for c in (0.01, 0.1, 1, 10)],
    "random_forest": [{"n_estimators": n, "max_depth": d} for n in (50, 100) for d in (5, 10)],
    "xgboost": [{"n_estimators": n, "max_depth": d} for n in (50, 100) for d in (3, 5)],
}
# Untuned defaults per family.
DEFAULTS = {
    "logistic_regression": {"C": 1.0},
    "random_forest": {"n_estimators": 100, "max_depth": None},
    "xgboost": {"n_estimators": 100, "max_depth": 5},
}
MAX_TREE_DEPTH = 30

#: Request fields and the model inputs that they feed.
REQUEST_INPUTS = {
    "TotalTransactionAmount": "total_transaction_amount", "AvgTransactionAmount": "avg_transaction_amount",
    "TransactionCount": "transaction_count", "TransactionStdAmount": "std_transaction_amount",
    "TransactionHour": "transaction_hour", "TransactionDay": "transaction_day",
    "TransactionMonth": "transaction_month", "TransactionYear": "transaction_year",
}


def feature_columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in skip]


def _training_set(prep: PipelineModel, rows: DataFrame, features: Sequence[str]) -> TrainingSet:
    """Prepared rows, with the fitted quantiles of each feature, scaled as the rows are, as borders of its bins."""
    quantiles, scales = prep.stages[0].fitted()["quantiles"], prep.stages[1].fitted()
    borders = [np.unique([(q - scales["mean"][f]) / scales["std"][f] for q in quantiles[f]] if scales["std"][f] else []) for f in features]
    return TrainingSet(prep.transform(rows).select("_x", LABEL), borders)


def _logistic(prep: PipelineModel, rows: DataFrame, c: float):
    prepared = prep.transform(rows).select("_x", LABEL).persist()
    try:
        return LogisticRegression(featuresCol="_x", labelCol=LABEL, regParam=1.0 / (c * prepared.count()), elasticNetParam=0.0,
                                  standardization=False, fitIntercept=True, maxIter=500, tol=1e-9).fit(prepared)
    finally:
        prepared.unpersist()


def probability(scored: DataFrame, out: str = "probability") -> DataFrame:
    return scored.withColumn(out, vector_to_array(F.col("probability"))[1])


def fit(family: str, params: dict, train: DataFrame, features: Sequence[str], seed: int = 42,
        prep: PipelineModel | None = None) -> PipelineModel:
    """Fit one family with its preprocessing, which is fitted first unless given."""
    if family not in FAMILIES:
        raise ValueError(f"Unsupported model: {family}")
    prep = prep or preprocessing(features).fit(train)
    if family == "logistic_regression":
        model = _logistic(prep, train, params["C"])
    elif family == "random_forest":
        model = forests([_training_set(prep, train, features)], LABEL, params["n_estimators"], params.get("max_depth") or MAX_TREE_DEPTH, seed)[0]
    else:
        depth = params["max_depth"]
        model = boosted_trees([_training_set(prep, train, features)], LABEL, [depth], params["n_estimators"])[0][depth]
    return PipelineModel(stages=[*prep.stages, model])


def score_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Score validated requests with a fitted model: (request_id, CustomerId,
    risk_probability, risk_label). Model inputs that a request lacks take the
    medians of the training rows."""
    fields = {name: field for field, name in REQUEST_INPUTS.items()}
    inputs = [(F.col(fields[c]) if c in fields else F.lit(None)).cast("double").alias(c) for c in model.stages[0].getInputCols()]
    scored = probability(model.transform(requests.select("request_id", "CustomerId", *inputs)), "risk_probability")
    return scored.select("request_id", "CustomerId", "risk_probability", (F.col("risk_probability") > 0.5).cast("int").alias("risk_label"))


def coefficients(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    lr = model.stages[-1]
    return [(f, float(c)) for f, c in zip(features, lr.coefficients.toArray())] + [
        ("__intercept__", float(lr.intercept))]


def gbt_prefix_scores(model: PipelineModel, df: DataFrame, rounds: int, out: str = "margin") -> DataFrame:
    """Raw boosting margin of the first ``rounds`` trees (ordering equals the
    probability's, which is all AUC needs)."""
    prepared = PipelineModel(stages=model.stages[:-1]).transform(df)
    return prepared.withColumn(out, model.stages[-1].limited(rounds).margin())


def metrics_row(scored: DataFrame, score: str = "probability") -> dict:
    """Five metrics of a scored frame (label ``is_high_risk``)."""
    m = classification_metrics(scored.withColumn("_g", F.lit(1)), ["_g"], LABEL, score).collect()[0]
    a = roc_auc(scored.withColumn("_g", F.lit(1)), ["_g"], LABEL, score).collect()[0]
    return {"accuracy": m["accuracy"], "precision": m["precision"], "recall": m["recall"], "f1": m["f1"],
            "roc_auc": a["roc_auc"]}


def exact_auc(scored: DataFrame, score: str) -> float | None:
    return roc_auc(scored.withColumn("_g", F.lit(1)), ["_g"], LABEL, score).collect()[0]["roc_auc"]


def with_folds(df: DataFrame, keys: Sequence[str], k: int = 3, seed: int = 42) -> DataFrame:
    return stratified_folds(df, LABEL, keys, k=k, seed=seed)


def with_split(df: DataFrame, keys: Sequence[str], test_size: float = 0.2, seed: int = 42) -> DataFrame:
    return stratified_split(df, LABEL, keys, test_size=test_size, seed=seed)


@dataclass
class SearchResult:
    family: str
    rows: list[tuple[dict, float]]     # (params, mean fold AUC) in grid order
    best: dict
    model: PipelineModel


def params_json(params: dict) -> str:
    return json.dumps(params, sort_keys=True)


def preprocessing(features: Sequence[str]) -> Pipeline:
    """Median fill, population scaling and assembly into the ``_x`` vector; a feature without any value is 0 throughout."""
    return Pipeline(stages=[MedianImputer(list(features), keep_empty=True, also=BORDERS), PopulationScaler(list(features)),
                            VectorAssembler(inputCols=list(features), outputCol="_x", handleInvalid="keep")])


def grid_search_all(families: Sequence[str], folded: DataFrame, features: Sequence[str],
                    grids: dict | None = None, k: int = 3, seed: int = 42) -> dict[str, SearchResult]:
    """Mean exact AUC over k folds for each family and grid point; the best
    point of each family is refit on all rows. Preprocessing is fitted once per
    fold (on that fold's training rows) and once on all rows, and shared by every
    family and grid point. The fits of all folds and the refit grow together."""
    grids = {f: list((grids or {}).get(f) or GRIDS[f]) for f in families}
    whole = preprocessing(features).fit(folded)
    preps = [preprocessing(features).fit(folded.where(F.col("fold") != fold)) for fold in range(k)]
    sets = [_training_set(p, folded.where(F.col("fold") != fold), features) for fold, p in enumerate(preps)]
    sets.append(_training_set(whole, folded, features))
    results = {}
    for family in families:
        grid = grids[family]
        if family == "logistic_regression":
            aucs = _logistic_aucs(folded, features, preps, grid)
        else:
            points = _tree_models(family, grid, sets, seed)
            aucs = _tree_aucs(folded, preps, points[:-1], grid)
        rows = [(p, _mean(aucs[params_json(p)])) for p in grid]
        best_auc = max((v for _, v in rows if v is not None), default=None)
        at = next((i for i, (_, v) in enumerate(rows) if v == best_auc), 0)
        model = _logistic(whole, folded, grid[at]["C"]) if family == "logistic_regression" else points[-1][at]
        results[family] = SearchResult(family, rows, grid[at], PipelineModel(stages=[*whole.stages, model]))
    return results


def _tree_models(family: str, grid: Sequence[dict], sets: Sequence[TrainingSet], seed: int) -> list[list[TreesModel]]:
    """For every set, the model of each grid point. Fewer trees are the first of more; a shallower forest is a deeper one cut back."""
    most = max(p["n_estimators"] for p in grid)
    if family == "random_forest":
        depth = max(p["max_depth"] or MAX_TREE_DEPTH for p in grid)
        return [[m.limited(p["n_estimators"], p["max_depth"]) for p in grid] for m in forests(sets, LABEL, most, depth, seed)]
    boosted = boosted_trees(sets, LABEL, sorted({p["max_depth"] for p in grid}), most)
    return [[by_depth[p["max_depth"]].limited(p["n_estimators"]) for p in grid] for by_depth in boosted]


def _tree_aucs(folded: DataFrame, preps: Sequence[PipelineModel], models: Sequence[Sequence[TreesModel]], grid: Sequence[dict]) -> dict[str, list]:
    """Held-out AUC per fold for every grid point."""
    scored = None
    for fold, (prep, points) in enumerate(zip(preps, models)):
        test = prep.transform(folded.where(F.col("fold") == fold))
        scores = test.select(F.col(LABEL), F.lit(fold).alias("fold"), F.posexplode(F.array(*[m.margin() for m in points])).alias("point", "score"))
        scored = scores if scored is None else scored.union(scores)
    found = {(r["fold"], r["point"]): r["roc_auc"] for r in roc_auc(scored, ["fold", "point"], LABEL, "score").collect()}
    return {params_json(p): [found.get((fold, i)) for fold in range(len(preps))] for i, p in enumerate(grid)}


def _logistic_aucs(folded: DataFrame, features: Sequence[str], preps: Sequence[PipelineModel], grid: Sequence[dict]) -> dict[str, list]:
    """Held-out AUC per fold for every penalty."""
    scalings = [Scaling.of(prep, features) for prep in preps]
    weights = fit_folds(folded, features, LABEL, scalings, [p["C"] for p in grid])
    scored = held_out_scores(folded, features, LABEL, scalings, weights)
    found = {(r["fold"], r["penalty"]): r["roc_auc"] for r in roc_auc(scored, ["fold", "penalty"]).collect()}
    return {params_json(p): [found.get((fold, i)) for fold in range(len(preps))] for i, p in enumerate(grid)}


def grid_search(family: str, folded: DataFrame, features: Sequence[str], grid: Sequence[dict] | None = None,
                k: int = 3, seed: int = 42) -> SearchResult:
    """Grid search of one family (see :func:`grid_search_all`)."""
    return grid_search_all([family], folded, features, {family: grid} if grid else None, k, seed)[family]


def _mean(values):
    vals = [v for v in values if v is not None]
    return sum(vals) / len(vals) if vals else None


def leaderboard(families: Sequence[str], train: DataFrame, features: Sequence[str], seed: int = 42,
                tuned: dict | None = None) -> tuple[list[dict], dict]:
    """Fit each family (untuned defaults unless ``tuned`` gives a fitted search)
    and measure five metrics on the training rows. Returns (rows, models)."""
    rows, models = [], {}
    if unknown := set(families) - set(DEFAULTS):
        raise ValueError(f"Unsupported model: {', '.join(sorted(unknown))}")
    prep = None if tuned else preprocessing(features).fit(train)
    for family in families:
        start = time.time()
        if tuned and family in tuned:
            params, model = tuned[family].best, tuned[family].model
        else:
            params = DEFAULTS[family]
            model = fit(family, params, train, features, seed, prep)
        scored = probability(model.transform(train))
        row = {"model_name": family, "params": params_json(params), **metrics_row(scored),
               "seconds": time.time() - start}
        rows.append(row)
        models[family] = model
    best_auc = max((r["roc_auc"] for r in rows if r["roc_auc"] is not None), default=None)
    first = next((r["model_name"] for r in rows if r["roc_auc"] == best_auc), None)
    for r in rows:
        r["is_best"] = r["model_name"] == first
    return rows, models


_TYPES = {"string": T.StringType(), "double": T.DoubleType(), "boolean": T.BooleanType(), "bigint": T.LongType(),
          "int": T.IntegerType()}


def rows_frame(spark: SparkSession, rows: list[dict], columns: Sequence[tuple[str, str]]) -> DataFrame:
    """A small result table (one row per model family or grid point)."""
    schema = T.StructType([T.StructField(n, _TYPES[t]) for n, t in columns])
    return spark.createDataFrame([tuple(r.get(n) for n, _ in columns) for r in rows], schema)

