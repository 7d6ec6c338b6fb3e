"""Incremental and streaming jobs: idempotent merges, resume after a stop,
and stream restarts without loss or duplicates."""

from __future__ import annotations

import datetime as dt
import os
import re
import subprocess
import sys
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskframe.operators.customer import customer_aggregates, rfm
from riskframe.operators.incremental import BucketedTable, batch_partials, merge_latest, partials_to_features
from riskframe.plans.incremental import customer_rfm_stream, transactions_dedup, update_customer_features
from riskframe.session import state_dir
from riskframe.sources.tables import TRANSACTIONS_SCHEMA, read_table, read_transactions, table_path
from riskframe.streaming.customer_rfm import current_rfm, run_rfm_stream


def _rows(df, key):
    def norm(v):
        return None if isinstance(v, float) and v != v else v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=lambda r: str(r[key]))


def test_merge_is_idempotent_and_order_free(spark, small_dir):
    tx = read_transactions(spark, small_dir)
    lo, hi = tx.agg(F.min("BatchId"), F.max("BatchId")).collect()[0]
    mid = (lo + hi) // 2
    first, second = tx.where(F.col("BatchId") <= mid), tx.where(F.col("BatchId") > mid)
    merged = merge_latest(merge_latest(None, first, "TransactionId", "ingested_at"), second,
                          "TransactionId", "ingested_at")
    again = merge_latest(merged, second, "TransactionId", "ingested_at")
    reverse = merge_latest(merge_latest(None, second, "TransactionId", "ingested_at"), first,
                           "TransactionId", "ingested_at")
    key = merged.columns.index("TransactionId")
    assert _rows(merged, key) == _rows(again, key) == _rows(reverse, key)
    assert merged.count() == tx.select("TransactionId").distinct().count()


def _close_frames(a: pd.DataFrame, b: pd.DataFrame):
    a = a.sort_values("CustomerId").reset_index(drop=True)
    b = b.sort_values("CustomerId").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False, rtol=1e-9, atol=1e-6)


def test_late_batches_and_stopped_runs_count_once(spark, small_dir):
    tx = read_transactions(spark, small_dir)
    path = tempfile.mkdtemp(prefix="inc-", dir="/tmp")
    batches = sorted(r[0] for r in tx.select("BatchId").distinct().collect())
    late = F.col("BatchId").isin(batches[1::3])
    update_customer_features(spark, tx.where(~late), path)
    # Rows written but never put in the log (a stop mid-step) must be ignored on resume.
    table = BucketedTable(spark, path, "CustomerId")
    batch_partials(tx).withColumn("bucket", F.lit(1)).write.partitionBy("bucket").parquet(f"{table.path}/rows/version=stopped")
    update_customer_features(spark, tx, path)
    state = update_customer_features(spark, tx, path)
    log = table.log().where("batch IS NOT NULL").collect()
    assert sorted(r.batch for r in log) == batches and {r.step for r in log} == {1, 2}
    got = partials_to_features(state).drop("last_batch_id").toPandas()
    full = customer_aggregates(tx).toPandas()
    _close_frames(got[full.columns], full)


def test_dedup_rewrites_only_touched_buckets(spark, tmp_path):
    """Made-up feed: a second delivery with one correction and one new id."""
    def deliver(name, rows):
        full = spark.createDataFrame(rows, "TransactionId bigint, BatchId bigint, Amount double, ingested_at timestamp")
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in TRANSACTIONS_SCHEMA if f.name not in full.columns]
        full.select("*", *missing).write.mode("append").parquet(str(tmp_path / "transactions.parquet"))
    at = lambda hour: dt.datetime(2026, 1, 1, hour)
    deliver("first", [(i, 1, float(i), at(1)) for i in range(500)])
    assert transactions_dedup(spark, str(tmp_path)).count() == 500
    deliver("second", [(7, 3, 70.0, at(3)), (900, 3, 9.0, at(3))])
    assert transactions_dedup(spark, str(tmp_path)).count() == 501
    deliver("late", [(7, 2, -1.0, at(2)), (8, 2, 80.0, at(2))])
    found = {r.TransactionId: r.Amount for r in transactions_dedup(spark, str(tmp_path)).collect()}
    assert (len(found), found[7], found[8], found[900]) == (501, 70.0, 80.0, 9.0)
    table = BucketedTable(spark, state_dir(spark, "transactions_dedup", str(tmp_path)), "TransactionId")
    before = table.log().count()
    transactions_dedup(spark, str(tmp_path))
    assert table.log().count() == before
    places = table.log().where("bucket IS NOT NULL").groupBy("step").count().orderBy("step").collect()
    assert [r["count"] for r in places][1:] == [2, 2] and places[0]["count"] == table.buckets


APPLICATION = """
import sys
from pyspark.sql import functions as F
from riskframe.plans.incremental import customer_rfm_stream, incremental_customer_features
from riskframe.plans.scoring import score_stream
from riskframe.session import build_session
data, work = sys.argv[1:]
spark = build_session("local[2]", shuffle_partitions=2, extra={"riskframe.work.dir": work, "spark.sql.streaming.stateStore.minDeltasForSnapshot": "1"})
rows = score_stream(spark, data).select("request_id")
rfm = customer_rfm_stream(spark, data).agg(F.sum("frequency")).first()[0]
features = incremental_customer_features(spark, data).agg(F.sum("transaction_count")).first()[0]
print("FOUND", rows.count(), rows.distinct().count(), rfm, features)
"""


def test_empty_feed_gives_an_empty_table(spark, small_dir):
    state_dir = tempfile.mkdtemp(prefix="inc-", dir="/tmp")
    state = update_customer_features(spark, read_transactions(spark, small_dir).limit(0), state_dir)
    assert partials_to_features(state).collect() == []


def _split_files(src: str, column: str, parts: int) -> list[pa.Table]:
    table = pq.read_table(src).sort_by(column)
    size = -(-table.num_rows // parts)
    return [table.slice(i, size) for i in range(0, table.num_rows, size)]


def test_rfm_stream_restart_equals_batch(spark, small_dir):
    pieces = _split_files(table_path(small_dir, "transactions"), "ingested_at", 3)
    src = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    base = tempfile.mkdtemp(prefix="rfm-", dir="/tmp")
    for i, piece in enumerate(pieces[:2]):
        pq.write_table(piece, os.path.join(src, f"part-{i}.parquet"))
    run_rfm_stream(spark, src, TRANSACTIONS_SCHEMA, base + "/sink", base + "/ckpt", max_files_per_trigger=1)
    pq.write_table(pieces[2], os.path.join(src, "part-2.parquet"))
    run_rfm_stream(spark, src, TRANSACTIONS_SCHEMA, base + "/sink", base + "/ckpt", max_files_per_trigger=1)
    snap = F.lit("2026-02-01 00:00:00").cast("timestamp_ntz")
    got = current_rfm(spark, base + "/sink", snap).drop("last_transaction_time").toPandas()
    expected = rfm(read_transactions(spark, small_dir), snapshot=snap).toPandas()
    _close_frames(got[expected.columns], expected)
