"""Declared schemas of the workload's tables and readers for them.

Tables are read with their declared schema, never inferred, so a drifting
file fails loudly instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRANSACTIONS_SCHEMA = T.StructType([
    T.StructField("TransactionId", T.LongType()),
    T.StructField("BatchId", T.LongType()),
    T.StructField("CustomerId", T.LongType()),
    T.StructField("CurrencyCode", T.StringType()),
    T.StructField("CountryCode", T.StringType()),
    T.StructField("ProviderId", T.StringType()),
    T.StructField("ProductCategory", T.StringType()),
    T.StructField("ChannelId", T.StringType()),
    T.StructField("Amount", T.DoubleType()),
    T.StructField("Value", T.LongType()),
    T.StructField("TransactionStartTime", T.StringType()),
    T.StructField("PricingStrategy", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
])

CSV_LINES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
])

SCORE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

HOLDOUT_SCORES_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])

SCORECARD_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("center", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
])

SCHEMAS = {
    "transactions": TRANSACTIONS_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "holdout_scores": HOLDOUT_SCORES_SCHEMA,
    "scorecard": SCORECARD_SCHEMA,
}

# Column roles in the transaction feed.
NUMERIC_MEASURES = ["Amount", "Value"]
MODEL_NUMERIC = ["total_transaction_amount", "avg_transaction_amount", "transaction_count", "std_transaction_amount",
                 "transaction_hour", "transaction_day", "transaction_month", "transaction_year"]
MODEL_CATEGORICALS = ["CurrencyCode", "CountryCode", "ProductCategory", "ChannelId", "PricingStrategy"]
PROFILE_CATEGORICALS = ["ChannelId", "ProductCategory", "ProviderId", "PricingStrategy"]
ID_COLUMNS = ["TransactionId", "BatchId", "CustomerId"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The table's path for a file stream. Streams take a single file only by a
    pattern; this one matches the table alone, be it a file or a folder of part files."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``data_dir`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transactions")
