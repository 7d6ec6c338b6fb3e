"""Customer-level jobs over the transaction feed.

Each function takes a session and the folder holding the tables and returns
a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import customer as cust
from riskframe.operators.profile import describe_columns
from riskframe.operators.silence import return_curve
from riskframe.sources.tables import read_transactions


def customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: total, mean and sample std of the amount, and the number of transactions."""
    return cust.customer_aggregates(read_transactions(spark, data_dir))


def snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reference time for recency: the latest event time plus one day."""
    return cust.snapshot_date(read_transactions(spark, data_dir))


def rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value of every customer against the snapshot."""
    return cust.rfm(read_transactions(spark, data_dir))


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of recency, frequency and monetary."""
    table = cust.rfm(read_transactions(spark, data_dir))
    return describe_columns(table, ["recency", "frequency", "monetary"])


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with its customer's aggregates attached."""
    return cust.enrich_transactions(read_transactions(spark, data_dir))


def merge_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach a customer label table's is_high_risk to every transaction.

    The label table used here flags customers with a single transaction (a
    simple stand-in rule that needs no model); unknown and null customers get
    null."""
    tx = read_transactions(spark, data_dir)
    counts = tx.where(F.col("CustomerId").isNotNull()).groupBy("CustomerId").agg(F.count(F.lit(1)).alias("n"))
    labels = counts.select("CustomerId", (F.col("n") == 1).cast("int").alias("is_high_risk"))
    keyed = tx.select("TransactionId", "ingested_at", "CustomerId")
    return cust.merge_target(keyed, labels, counts=counts)


#: Earlier dates are placeholders that the source writes for an unknown time.
FIRST_DAY = "2025-10-01"


def return_after_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely customers are to come back after so many days of silence."""
    timed = cust.with_event_time(read_transactions(spark, data_dir))
    return return_curve(timed.select("CustomerId", F.to_date("event_time").alias("day")), first_day=FIRST_DAY)
