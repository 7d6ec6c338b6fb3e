"""Recency / frequency / monetary per customer, kept current from a stream.

The transaction feed is read as a file stream; a streaming aggregation keyed
by customer keeps the latest parsed event time, the row count and the exact
money sum in Spark's checkpointed state store. No watermark is set: late rows
count in full and state holds one row per customer. Each micro-batch's
changed customers are upserted into the sink: they are written to a folder
named by the batch id (replaced if the batch is replayed after a restart),
and readers take each customer's row from its latest batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.columns import MONEY_TYPE, days_between, money, parse_event_time

STATE_COLUMNS = T.StructType([
    T.StructField("CustomerId", T.LongType()), T.StructField("last_transaction_time", T.TimestampNTZType()),
    T.StructField("frequency", T.LongType()), T.StructField("monetary", T.DecimalType(38, 10)),
    T.StructField("batch_id", T.LongType())])


def run_rfm_stream(spark: SparkSession, source: str, schema: T.StructType, sink: str, checkpoint: str,
                   max_files_per_trigger: int | None = None,
                   available_now: bool = True):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    feed = reader.parquet(source)
    per_customer = (feed.where(F.col("CustomerId").isNotNull())
                    .groupBy("CustomerId")
                    .agg(F.max(parse_event_time(F.col("TransactionStartTime"))).alias("last_transaction_time"),
                         F.count(F.lit(1)).alias("frequency"),
                         F.coalesce(F.sum(money(F.col("Amount"))), F.lit(0).cast(MONEY_TYPE))
                         .cast(MONEY_TYPE).alias("monetary")))

    def upsert(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = (per_customer.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def current_rfm(spark: SparkSession, sink: str, snapshot: Column) -> DataFrame:
    """Each customer's row from its latest upsert, with recency against ``snapshot``."""
    rows = spark.read.schema(STATE_COLUMNS).parquet(sink)
    latest = rows.groupBy("CustomerId").agg(
        F.max_by(F.struct("last_transaction_time", "frequency", "monetary"), F.col("batch_id")).alias("r"))
    return latest.select(
        "CustomerId", F.col("r.last_transaction_time").alias("last_transaction_time"),
        days_between(F.col("r.last_transaction_time"), snapshot).alias("recency"),
        F.col("r.frequency").alias("frequency"), F.col("r.monetary").cast("double").alias("monetary"))
