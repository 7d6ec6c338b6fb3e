"""Incremental jobs over the ingest feed: the current version of every
transaction, customer aggregates maintained batch by batch, and RFM kept up
to date by a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.incremental import (BucketedTable, batch_partials, merge_latest, merge_partials,
                                             partials_to_features)
from riskframe.session import state_dir
from riskframe.sources.tables import TRANSACTIONS_SCHEMA, read_transactions, stream_path
from riskframe.streaming.customer_rfm import current_rfm, run_rfm_stream

RFM_STREAM_SNAPSHOT = "2026-02-01 00:00:00"


def transactions_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per TransactionId: its latest delivered version. Batches that the
    target table does not hold yet are merged into it."""
    target = BucketedTable(spark, state_dir(spark, "transactions_dedup", data_dir), "TransactionId")
    current = target.update(read_transactions(spark, data_dir), lambda rows: rows,
                            lambda known, new: merge_latest(known, new, "TransactionId", "ingested_at"))
    return current.select(*TRANSACTIONS_SCHEMA.fieldNames())


def update_customer_features(spark: SparkSession, tx: DataFrame, path: str) -> DataFrame:
    """Fold all batches that are not committed yet into the stored state and return it."""
    return BucketedTable(spark, path, "CustomerId").update(tx, batch_partials, merge_partials)


def incremental_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer aggregates maintained by merging ingest batches; equal to a full
    recompute after the last batch, in whatever order batches come."""
    path = state_dir(spark, "incremental_customer_features", data_dir)
    return partials_to_features(update_customer_features(spark, read_transactions(spark, data_dir), path))


def customer_rfm_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed through a stateful per-customer aggregation, upserting
    changed customers; return the current RFM against the fixed snapshot."""
    base = state_dir(spark, "customer_rfm_stream", data_dir)
    run_rfm_stream(spark, stream_path(data_dir, "transactions"), TRANSACTIONS_SCHEMA, sink=base + "/rfm",
                   checkpoint=base + "/checkpoint")
    snapshot = F.lit(RFM_STREAM_SNAPSHOT).cast("timestamp_ntz")
    return current_rfm(spark, base + "/rfm", snapshot)
