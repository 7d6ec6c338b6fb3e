"""Streaming request scoring with exactly-once output.

Requests are read as a file stream, de-duplicated by request id with Spark's
state store (so a re-delivered request adds no row even when it arrives in a
later micro-batch), validated and scored with the static scorecard. Each
micro-batch writes its valid scores and its rejected requests to folders
named by the batch id, replacing them if the batch is replayed after a
restart; together with the checkpoint this gives no loss and no duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators.scoring import Scorecard, validate_requests


def _write_batch(path: str, df: DataFrame, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def run_scoring_stream(spark: SparkSession, source: str, schema: T.StructType, scorecard: Scorecard,
                       sink: str, quarantine: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (and, with ``available_now``, finish) the scoring stream over the
    request files of ``source``, a Parquet file or a folder of them. Returns the StreamingQuery."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    requests = reader.parquet(source).dropDuplicates(["request_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = validate_requests(batch).persist()
        try:
            scored = scorecard.score(checked.where(F.col("valid")))
            _write_batch(sink, scored.select("request_id", "CustomerId", "risk_probability", "risk_label"), batch_id)
            _write_batch(quarantine, checked.where(~F.col("valid")).select("request_id", "received_at", "body",
                                                                           "errors"), batch_id)
        finally:
            checked.unpersist()

    writer = requests.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_scores(spark: SparkSession, sink: str) -> DataFrame:
    schema = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("CustomerId", T.LongType()),
                           T.StructField("risk_probability", T.DoubleType()),
                           T.StructField("risk_label", T.IntegerType()), T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(sink).drop("batch_id")
