"""Hourly figures of the scoring service, kept current while requests arrive.

Requests are de-duplicated by id and added up per hour in Spark's checkpointed
state store. No watermark is set, so a late request still counts in its hour;
state holds every request id and one row per hour. Changed hours are upserted:
each micro-batch writes them to a folder named by its id (replaced if the batch
is replayed), and readers take each hour's row from its latest batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators.scoring import Scorecard, validate_requests

FIGURES = T.StructType([
    T.StructField("requests", T.LongType()), T.StructField("rejected", T.LongType()), T.StructField("high_risk", T.LongType()),
    T.StructField("mean_probability", T.DoubleType()), T.StructField("longest_delay", T.DoubleType())])


def hour_of(time: Column) -> Column:
    """Start of the UTC hour, whatever the session's time zone."""
    seconds = F.unix_seconds(time)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def hourly_figures(requests: DataFrame, card: Scorecard) -> DataFrame:
    """Load, rejects, risk and delay per hour of distinct requests (a table or a stream).

    Probabilities are added as decimals, so the mean does not depend on how the
    requests are cut into batches."""
    scored = card.score(validate_requests(requests))
    probability = F.when(F.col("valid"), F.col("risk_probability"))
    delay = F.unix_micros("received_at") - F.unix_micros("sent_at")
    return scored.groupBy(hour_of(F.coalesce("sent_at", "received_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("valid")).alias("rejected"),
        F.count_if(F.col("valid") & (F.col("risk_label") == 1)).alias("high_risk"),
        F.try_divide(F.sum(probability.cast("decimal(28,18)")).cast("double"), F.count(probability)).alias("mean_probability"),
        (F.max(delay) / 1_000_000).alias("longest_delay"))


def run_monitor_stream(spark: SparkSession, source: str, schema: T.StructType, scorecard: Scorecard, sink: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (and, with ``available_now``, finish) the stream over the request files. Returns the StreamingQuery."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    hours = hourly_figures(reader.parquet(source).dropDuplicates(["request_id"]), scorecard)

    def upsert(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = hours.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def current_hours(spark: SparkSession, sink: str) -> DataFrame:
    """Each hour's figures from its latest upsert."""
    schema = T.StructType([T.StructField("hour", T.TimestampType()), *FIGURES.fields, T.StructField("batch_id", T.LongType())])
    latest = spark.read.schema(schema).parquet(sink).groupBy("hour").agg(
        F.max_by(F.struct(*FIGURES.fieldNames()), F.col("batch_id")).alias("f"))
    return latest.select("hour", "f.*")
