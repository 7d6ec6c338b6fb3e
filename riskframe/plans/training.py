"""Model jobs on the labelled transaction table: single fits of each family,
cross-validated grid search, the leaderboard with its run log, hold-out
evaluation and the end-to-end train-and-select job."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import training as tr
from riskframe.operators.woe import WoeBinner, category_woe, encode_category
from riskframe.plans.labels import proxy_label_build
from riskframe.session import ensure_checkpoint_dir, state_dir, work_dir
from riskframe.sources.tables import MODEL_CATEGORICALS, MODEL_NUMERIC

ID_COLUMNS = ["TransactionId", "BatchId", "CustomerId"]
KEYS = ["TransactionId", "ingested_at"]


def training_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Labelled rows (non-null label) with their numeric feature columns. They
    come from the stored labelled table, so all fits that follow read the same rows."""
    ensure_checkpoint_dir(spark)
    labelled = proxy_label_build(spark, data_dir).where(F.col(tr.LABEL).isNotNull())
    features = tr.feature_columns(labelled, ID_COLUMNS + [tr.LABEL])
    rows = labelled.select(*KEYS, *features, F.col(tr.LABEL).cast("int").alias(tr.LABEL))
    return rows, features


def _save(model, spark, data_dir, name):
    model.write().overwrite().save(work_dir(spark, f"models/{name}", source=data_dir))


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients (standardized scale) and intercept of the C = 1 logistic regression."""
    rows, features = training_rows(spark, data_dir)
    model = tr.fit("logistic_regression", tr.DEFAULTS["logistic_regression"], rows, features)
    _save(model, spark, data_dir, "logistic_regression")
    return spark.createDataFrame(tr.coefficients(model, features), "feature string, coefficient double")


def _scored_training_rows(spark, data_dir, family) -> DataFrame:
    rows, features = training_rows(spark, data_dir)
    model = tr.fit(family, tr.DEFAULTS[family], rows, features)
    _save(model, spark, data_dir, family)
    return tr.probability(model.transform(rows)).select(*KEYS, tr.LABEL, "probability")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probability of every training row from the default random forest (saved with its preprocessing)."""
    return _scored_training_rows(spark, data_dir, "random_forest")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probability of every training row from the default boosted trees (saved with its preprocessing)."""
    return _scored_training_rows(spark, data_dir, "xgboost")


def _grid_rows(spark, results) -> DataFrame:
    out = []
    for res in results:
        for params, auc in res.rows:
            out.append({"model_name": res.family, "params": tr.params_json(params), "mean_cv_auc": auc,
                        "chosen": params == res.best})
    return tr.rows_frame(spark, out, [("model_name", "string"), ("params", "string"),
                                      ("mean_cv_auc", "double"), ("chosen", "boolean")])


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 3-fold exact AUC per family and grid point; the chosen point of
    each family is refit on all rows and saved."""
    rows, features = training_rows(spark, data_dir)
    folded = tr.with_folds(rows, KEYS).checkpoint(eager=True)
    results = tr.grid_search_all(tr.FAMILIES, folded, features)
    for family, res in results.items():
        _save(res.model, spark, data_dir, f"grid_search/{family}")
    return _grid_rows(spark, list(results.values()))


LEADERBOARD_COLUMNS = [("model_name", "string"), ("accuracy", "double"), ("precision", "double"),
                       ("recall", "double"), ("f1", "double"), ("roc_auc", "double"), ("is_best", "boolean")]


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each family fitted once with its defaults; five metrics on the training
    rows; the best AUC marked. Rows are appended, with parameters and run
    time, to a run-log table."""
    rows, features = training_rows(spark, data_dir)
    board, _ = tr.leaderboard(tr.FAMILIES, rows, features)
    log = tr.rows_frame(spark, board, LEADERBOARD_COLUMNS + [("params", "string"), ("seconds", "double")])
    log.withColumn("logged_at", F.current_timestamp()).write.mode("append").parquet(
        work_dir(spark, "run_log", source=data_dir))
    return tr.rows_frame(spark, board, LEADERBOARD_COLUMNS)


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the leaderboard's best family on the 80% training split (its
    preprocessing too) and report five metrics on the 20% hold-out."""
    rows, features = training_rows(spark, data_dir)
    board, _ = tr.leaderboard(tr.FAMILIES, rows, features)
    best = next(r["model_name"] for r in board if r["is_best"])
    split = tr.with_split(rows, KEYS).checkpoint(eager=True)
    model = tr.fit(best, tr.DEFAULTS[best], split.where(F.col("split") == "train"), features)
    _save(model, spark, data_dir, f"holdout/{best}")
    test = tr.probability(model.transform(split.where(F.col("split") == "test")))
    m = tr.metrics_row(test)
    return tr.rows_frame(spark, [{"model_name": best, **m}], LEADERBOARD_COLUMNS[:-1])


def train_select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split 80/20; tune every family by 3-fold cross-validated AUC on the
    training split and refit it there; report training metrics and hold-out
    AUC; save the best model with its preprocessing and write the leaderboard
    and the best model's hold-out metrics."""
    rows, features = training_rows(spark, data_dir)
    split = tr.with_split(rows, KEYS).checkpoint(eager=True)
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    folded = tr.with_folds(train.drop("split"), KEYS).checkpoint(eager=True)
    tuned = tr.grid_search_all(tr.FAMILIES, folded, features)
    board, models = tr.leaderboard(tr.FAMILIES, train, features, tuned=tuned)
    holdout = {}
    for r in board:
        scored = tr.probability(models[r["model_name"]].transform(test))
        holdout[r["model_name"]] = tr.metrics_row(scored)
        r["holdout_roc_auc"] = holdout[r["model_name"]]["roc_auc"]
    best = next(r["model_name"] for r in board if r["is_best"])
    base = state_dir(spark, "train_select_model", data_dir)
    models[best].write().overwrite().save(base + "/best_model")
    columns = [("model_name", "string"), ("params", "string"), ("accuracy", "double"), ("precision", "double"),
               ("recall", "double"), ("f1", "double"), ("roc_auc", "double"), ("holdout_roc_auc", "double"),
               ("is_best", "boolean")]
    table = tr.rows_frame(spark, board, columns)
    table.write.mode("overwrite").parquet(base + "/leaderboard")
    tr.rows_frame(spark, [{"model_name": best, **holdout[best]}], LEADERBOARD_COLUMNS[:-1]).write.mode(
        "overwrite").parquet(base + "/best_holdout_metrics")
    return table


def selected_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The best model as `train_select_model` saved it; without a saved one, training runs first."""
    base = state_dir(spark, "train_select_model", data_dir)
    try:
        spark.read.parquet(base + "/leaderboard")  # written after the model
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        train_select_model(spark, data_dir)
    return PipelineModel.load(base + "/best_model")


def woe_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of Evidence of every value of the categorical columns against the
    proxy label, with each column's information value."""
    rows = proxy_label_build(spark, data_dir).select(*[F.col(c).cast("string").alias(c) for c in MODEL_CATEGORICALS], tr.LABEL)
    return category_woe(rows.unpivot([tr.LABEL], MODEL_CATEGORICALS, "feature", "value").withColumnRenamed(tr.LABEL, "label"))


def woe_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The categorical columns of all labelled and unlabelled transactions, each value
    replaced by its Weight of Evidence against the proxy label. The fitted bins are
    kept as a table, and the information value of every column as another."""
    rows = proxy_label_build(spark, data_dir).select(
        *KEYS, F.col(tr.LABEL).cast("int").alias(tr.LABEL), *[F.col(c).cast("string").alias(c) for c in MODEL_CATEGORICALS])
    base = work_dir(spark, "woe_encode_categories", source=data_dir)
    long_rows = rows.unpivot([tr.LABEL], MODEL_CATEGORICALS, "feature", "value").withColumnRenamed(tr.LABEL, "label")
    category_woe(long_rows).write.mode("overwrite").parquet(base + "/bins")
    bins = spark.read.parquet(base + "/bins")
    seen = bins.agg(F.sum("events").alias("events"), F.sum("non_events").alias("non_events")).first()
    if not seen["events"] or not seen["non_events"]:
        raise ValueError("Weight of Evidence needs a label with exactly two values")
    ranked = bins.groupBy("feature").agg(F.max("iv").alias("information_value")).orderBy(F.desc("information_value"), "feature")
    ranked.coalesce(1).write.mode("overwrite").parquet(base + "/information_value")
    for column in MODEL_CATEGORICALS:
        rows = encode_category(rows, bins, column, f"{column}_woe")
    return rows.select(*KEYS, tr.LABEL, *[F.col(f"{c}_woe").alias(c) for c in MODEL_CATEGORICALS])


def _fit_feature_woe(rows: DataFrame):
    long_rows = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in MODEL_NUMERIC])).alias("f"),
        tr.LABEL).select("f.feature", "f.value", F.col(tr.LABEL).alias("label"))
    return WoeBinner(max_bins=20, few_values=5, event=1).fit(long_rows)


def woe_feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of Evidence bins of the engineered customer features against the
    proxy label, with each feature's information value and rank."""
    rows, _ = training_rows(spark, data_dir)
    model = _fit_feature_woe(rows)
    bins = model.bins_frame(spark)
    iv = model.information_value(spark)
    return bins.join(iv, "feature", "left").select("feature", "bin", "lower", "upper", "events", "non_events",
                                                   "woe", "iv", "rank")


def train_logistic_woe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interpretable scorecard: the engineered features replaced by their
    WoE, then an L2 logistic regression (C = 1) of the proxy label. Returns
    each WoE feature's coefficient and information value; the WoE bins and
    the model are saved together."""
    rows, _ = training_rows(spark, data_dir)
    model = _fit_feature_woe(rows)
    encoded = model.transform_wide(rows, MODEL_NUMERIC)
    woe_cols = [f"{c}_woe" for c in MODEL_NUMERIC]
    n = encoded.count()
    lr = LogisticRegression(featuresCol="_x", labelCol=tr.LABEL, regParam=1.0 / n, elasticNetParam=0.0,
                            standardization=False, maxIter=500, tol=1e-9)
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=woe_cols, outputCol="_x"), lr]).fit(encoded)
    base = work_dir(spark, "train_logistic_woe", source=data_dir)
    pipeline.write().overwrite().save(base + "/model")
    spark.createDataFrame([(model.to_json(),)], "bins string").write.mode("overwrite").parquet(base + "/woe_bins")
    fitted = pipeline.stages[-1]
    iv = {r["feature"]: r["iv"] for r in model.information_value(spark).collect()}
    out = [(c, float(w), iv.get(c)) for c, w in zip(MODEL_NUMERIC, fitted.coefficients.toArray())]
    out.append(("__intercept__", float(fitted.intercept), None))
    return spark.createDataFrame(out, "feature string, coefficient double, iv double")
