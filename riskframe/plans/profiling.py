"""Profiling jobs over the transaction feed: the figures an analyst looks at
before modelling (missing values, moments, outliers, categories, shape of the
amount distributions, correlation)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import parse_event_time, signed_log as slog
from riskframe.operators import profile as prof
from riskframe.operators.features import date_parts, select_numeric
from riskframe.session import work_dir
from riskframe.sources.tables import NUMERIC_MEASURES, PROFILE_CATEGORICALS, read_transactions

VALUE_COUNT_COLUMNS = ["CurrencyCode", "CountryCode", "ProductCategory", "ChannelId", "ProviderId",
                       "PricingStrategy"]
APPROX_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def _tx(spark, data_dir):
    return read_transactions(spark, data_dir)


def _signed_log_long(tx: DataFrame) -> DataFrame:
    wide = tx.select(slog("Amount").alias("amount_slog"), slog("Value").alias("value_slog"))
    return wide.unpivot([], ["amount_slog", "value_slog"], "column_name", "value")


def data_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and, per column, its type and count of present values."""
    return prof.data_overview(_tx(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing (null or NaN) values per column and their share of all rows."""
    return prof.missing_values(_tx(spark, data_dir))


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles, max, skew and kurtosis of Amount and Value."""
    return prof.summary_statistics(_tx(spark, data_dir), NUMERIC_MEASURES)


def outlier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """1.5 IQR fences of Amount and Value and the rows strictly outside them."""
    return prof.outlier_metrics(_tx(spark, data_dir), NUMERIC_MEASURES)


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of Amount and Value: quartiles, whiskers, outliers, range."""
    return prof.boxplot_stats(_tx(spark, data_dir), NUMERIC_MEASURES)


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of Amount and Value from mergeable sketches."""
    return prof.approx_quantiles(_tx(spark, data_dir), NUMERIC_MEASURES, APPROX_PROBS)


def approx_outlier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR fences from approximate quartiles, with exact counts outside them."""
    return prof.approx_outlier_metrics(_tx(spark, data_dir), NUMERIC_MEASURES)


def categorical_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cardinality, top-value share and entropy of the profiled categoricals."""
    return prof.categorical_metrics(_tx(spark, data_dir), PROFILE_CATEGORICALS)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, share and rank of every value of the categorical columns."""
    return prof.value_counts(_tx(spark, data_dir), VALUE_COUNT_COLUMNS)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four most frequent values of each profiled categorical."""
    return prof.top_categories(_tx(spark, data_dir), PROFILE_CATEGORICALS, k=4)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of Amount and Value, empty bins kept."""
    return prof.histogram(prof.measures_long(_tx(spark, data_dir), NUMERIC_MEASURES))


def histogram_signed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of the signed-log amounts."""
    return prof.histogram(_signed_log_long(_tx(spark, data_dir)))


def kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of Amount and Value on a 200-point grid."""
    return prof.kde(prof.measures_long(_tx(spark, data_dir), NUMERIC_MEASURES))


def kde_signed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of the signed-log amounts on a 200-point grid."""
    return prof.kde(_signed_log_long(_tx(spark, data_dir)))


def corr_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of Amount and Value in long form."""
    return prof.corr_pearson(_tx(spark, data_dir), NUMERIC_MEASURES)


def corr_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rank correlation of Amount and Value in long form."""
    return prof.corr_spearman(_tx(spark, data_dir), NUMERIC_MEASURES)


def signed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """sign(x) * ln(1 + |x|) of Amount and Value for every transaction."""
    tx = _tx(spark, data_dir)
    return tx.select("TransactionId", "ingested_at", slog("Amount").alias("amount_slog"),
                     slog("Value").alias("value_slog"))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event-time text and its parsed wall-clock timestamp per transaction."""
    tx = _tx(spark, data_dir)
    return tx.select("TransactionId", "ingested_at", "TransactionStartTime",
                     parse_event_time("TransactionStartTime").alias("parsed_time"))


def datetime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, day of month, month and year of each transaction's parsed event time."""
    tx = _tx(spark, data_dir).withColumn("_t", parse_event_time("TransactionStartTime"))
    return date_parts(tx, "_t").select("TransactionId", "ingested_at", "transaction_hour", "transaction_day",
                                       "transaction_month", "transaction_year")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric columns of the feed other than its id columns."""
    return select_numeric(_tx(spark, data_dir), exclude=["TransactionId", "BatchId", "CustomerId"])


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five rows in (TransactionId, ingested_at) order; a top-k, not a sort."""
    return _tx(spark, data_dir).orderBy(F.col("TransactionId").asc(), F.col("ingested_at").asc()).limit(5)


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile of the raw feed as one long table, also written as a table."""
    report = prof.eda_report(_tx(spark, data_dir), NUMERIC_MEASURES, PROFILE_CATEGORICALS)
    path = work_dir(spark, "eda_report", source=data_dir)
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def corr_kendall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Kendall tau-b of Amount and Value in long form."""
    return prof.corr_kendall(_tx(spark, data_dir), NUMERIC_MEASURES)
