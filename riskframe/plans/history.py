"""Jobs that look at customers as they were known at a moment: leak-free training
features, and an audit of the figures that callers send."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import parse_event_time
from riskframe.operators.customer import AGGREGATE_COLUMNS
from riskframe.operators.history import spending_before
from riskframe.plans.scoring import validated_table
from riskframe.session import ensure_checkpoint_dir, work_dir
from riskframe.sources.tables import read_transactions

#: Request fields and the known figures they are held against; a larger difference is a mismatch.
AUDITED = {"AvgTransactionAmount": "known_avg", "TotalTransactionAmount": "known_total",
           "TransactionCount": "known_count", "TransactionStdAmount": "known_std"}
TOLERANCE = 0.01


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with its customer's aggregates over earlier arrivals only,
    and the parts of its own event time; written as a table."""
    ensure_checkpoint_dir(spark)
    tx = read_transactions(spark, data_dir)
    asked = tx.select("TransactionId", "ingested_at", "CustomerId", F.col("ingested_at").alias("at"), "TransactionStartTime")
    known = spending_before(tx, asked)
    timed = known.withColumn("event", parse_event_time(F.col("TransactionStartTime")))
    parts = {"hour": F.hour, "day": F.dayofmonth, "month": F.month, "year": F.year}
    path = work_dir(spark, "point_in_time_features", source=data_dir)
    timed.select("TransactionId", "ingested_at", "CustomerId", *AGGREGATE_COLUMNS,
                 *[part("event").alias(f"transaction_{name}") for name, part in parts.items()]).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def request_feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer figures in every valid scoring request against what the feed had shown when it came."""
    ensure_checkpoint_dir(spark)
    requests = validated_table(spark, data_dir, "request_feature_audit").where(F.col("valid")).withColumnRenamed("received_at", "at")
    known = spending_before(read_transactions(spark, data_dir), requests.select("request_id", "CustomerId", "at", *AUDITED))
    known = known.withColumnsRenamed(dict(zip(AGGREGATE_COLUMNS, ["known_total", "known_avg", "known_count", "known_std"], strict=True)))
    differs = [F.when(F.col(k).isNull() | (F.abs(F.col(sent) - F.col(k)) > TOLERANCE), F.lit(sent)) for sent, k in AUDITED.items()]
    return known.select("request_id", "CustomerId", "known_count", "known_total", "known_avg", "known_std",
                        F.array_compact(F.array(*differs)).alias("mismatches"))
