"""Feature jobs: fitted fills, scaling and one-hot encoding, the enriched
feature table, and the full preprocessing fitted on one table and applied to
another, as serving does."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators.categories import apply_dictionary, category_dictionary
from riskframe.operators.drift import population_stability as psi
from riskframe.operators.features import feature_table
from riskframe.operators.preprocess import (MedianImputer, ModeImputer, OneHot, PopulationScaler,
                                            preprocessing_pipeline)
from riskframe.session import stored, work_dir
from riskframe.sources.csv_io import read_csv, write_csv
from riskframe.sources.tables import (MODEL_CATEGORICALS, MODEL_NUMERIC, NUMERIC_MEASURES, TRANSACTIONS_SCHEMA,
                                      read_transactions)

KEYS = ["TransactionId", "ingested_at"]
SERVING_CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


TEXT_CATEGORIES = ["CurrencyCode", "CountryCode", "ProviderId", "ProductCategory", "ChannelId"]


def harmonize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with one spelling per category; the dictionary of stored values is
    written as a side table."""
    tx = read_transactions(spark, data_dir)
    dictionary = stored(category_dictionary(tx, TEXT_CATEGORIES), "harmonize_categories/dictionary", data_dir)
    return apply_dictionary(tx, dictionary, TEXT_CATEGORIES)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and Value with missing values filled by their fitted medians."""
    tx = read_transactions(spark, data_dir)
    model = MedianImputer(NUMERIC_MEASURES).fit(tx)
    out = model.transform(tx)
    return out.select(*KEYS, *[c for c in NUMERIC_MEASURES if c in out.columns])


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five model categoricals with nulls filled by their fitted modes."""
    tx = read_transactions(spark, data_dir)
    return ModeImputer(MODEL_CATEGORICALS).fit(tx).transform(tx).select(*KEYS, *MODEL_CATEGORICALS)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and Value centred and scaled by fitted mean and population std."""
    tx = read_transactions(spark, data_dir)
    return PopulationScaler(NUMERIC_MEASURES).fit(tx).transform(tx).select(
        *KEYS, *[F.col(c).cast("double").alias(c) for c in NUMERIC_MEASURES])


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot blocks of the five model categoricals; the fitted vocabulary is
    written as a side table of (column_name, value, indicator)."""
    tx = read_transactions(spark, data_dir)
    model = OneHot(MODEL_CATEGORICALS, outputCol="encoded").fit(tx)
    vocab_schema = T.StructType([T.StructField("column_name", T.StringType()),
                                 T.StructField("value", T.StringType()), T.StructField("indicator", T.StringType())])
    vocab = spark.createDataFrame([(c, str(v), name) for c, v, name in model.vocabulary()], vocab_schema)
    vocab.write.mode("overwrite").parquet(work_dir(spark, "one_hot_vocabulary", source=data_dir))
    return model.transform(tx).select(*KEYS, "encoded")


def feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed time, date parts and customer aggregates on every transaction;
    the table is also written as CSV with a header, replacing earlier output."""
    tx = read_transactions(spark, data_dir)
    table = stored(feature_table(tx), "feature_build/table", data_dir)
    write_csv(table, work_dir(spark, "feature_build/csv", source=data_dir))
    return table


def _features_output(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).select(*KEYS, "features")


def preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit median fill + scaling of the 8 numeric features and mode fill +
    one-hot of the 5 categoricals on the feature table, save the fitted
    pipeline, load it back and apply it to every row. The feature table is
    stored once because each fitted stage reads it."""
    table = stored(feature_table(read_transactions(spark, data_dir)), "feature_table", data_dir)
    path = work_dir(spark, "preprocess", source=data_dir) + "/model"
    preprocessing_pipeline(MODEL_NUMERIC, MODEL_CATEGORICALS).fit(table).write().overwrite().save(path)
    return _features_output(PipelineModel.load(path), table)


def preprocess_fit_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on rows that arrived before the cut-off, save, load and apply the
    same fitted state to the later arrivals."""
    table = stored(feature_table(read_transactions(spark, data_dir)), "feature_table", data_dir)
    cutoff = F.lit(SERVING_CUTOFF)
    path = work_dir(spark, "preprocess_fit_apply", source=data_dir) + "/model"
    model = preprocessing_pipeline(MODEL_NUMERIC, MODEL_CATEGORICALS).fit(table.where(F.col("ingested_at") < cutoff))
    model.write().overwrite().save(path)
    return _features_output(PipelineModel.load(path), table.where(F.col("ingested_at") >= cutoff))


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of each model feature for every ingest week
    from the cut-off on, against the rows ingested before it (the period the
    preprocessing and models are fitted on): a signal for when to refit.

    Customer aggregates cover the row's own week and side of the cut-off, so
    weeks compare alike and no row holds later spending."""
    later = F.col("ingested_at") >= F.lit(SERVING_CUTOFF)
    # Monday of the UTC week: 1970-01-01 was a Thursday, three days after a Monday.
    days = F.floor(F.unix_micros("ingested_at") / F.lit(86_400_000_000))
    monday = (F.floor((days + 3) / 7) * 7 - 3).cast("int")
    tx = read_transactions(spark, data_dir).withColumn("week_start", F.date_add(F.lit(dt.date(1970, 1, 1)), monday))
    account = F.when(F.col("CustomerId").isNotNull(), F.struct("CustomerId", "week_start", later.alias("later")))
    table = stored(feature_table(tx.withColumn("account", account), key="account"), "population_stability", data_dir)
    return psi(table.where(~later), table.where(later), MODEL_NUMERIC, "week_start")


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transaction table as CSV (replacing the folder) and return it
    read back with the declared schema."""
    path = work_dir(spark, "csv_sink/transactions", source=data_dir)
    write_csv(read_transactions(spark, data_dir), path)
    return read_csv(spark, path, TRANSACTIONS_SCHEMA)
