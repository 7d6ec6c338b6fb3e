"""Incremental maintenance of keyed tables from ordered ingest batches.

Two patterns:

* **latest version per key** (``merge_latest``): a target table keyed by id is
  merged with a batch by keeping, per id, the row with the newest version
  column. The merge is a union plus one aggregate, so it is associative and
  idempotent: merging the same batch again leaves the target unchanged, and
  merging batches in any grouping gives the same table.
* **mergeable customer aggregates** (``batch_partials`` / ``merge_partials``):
  per customer counts, an exact decimal sum, and mean / M2 for the sample
  standard deviation (Chan, Golub and LeVeque's pairwise update), so a new
  batch's partials combine with the stored state without rereading history.

``BucketedTable`` keeps such a table between runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.columns import MONEY_TYPE, money, nan_to_null


def merge_latest(target: DataFrame | None, batch: DataFrame, key: str, version: str) -> DataFrame:
    """Per key, the row with the greatest ``version`` among target and batch
    rows; rows equal in key and version are copies, so ties are harmless."""
    rows = batch if target is None else target.unionByName(batch)
    cols = rows.columns
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(version)).alias("_r"))
    return latest.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def batch_partials(tx: DataFrame, key: str = "CustomerId", amount: str = "Amount",
                   batch_col: str = "BatchId") -> DataFrame:
    """Mergeable per-customer partial aggregates of a set of rows."""
    x = nan_to_null(F.col(amount))
    return tx.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"), F.count(x).alias("n"),
        F.coalesce(F.sum(money(F.col(amount))), F.lit(0)).cast(MONEY_TYPE).alias("total"),
        F.avg(x).alias("mean"), (F.var_pop(x) * F.count(x)).alias("m2"),
        F.max(batch_col).alias("last_batch_id")).withColumnRenamed(key, "CustomerId")


def merge_partials(state: DataFrame | None, delta: DataFrame) -> DataFrame:
    """Combine two partial tables (full outer join on the customer)."""
    if state is None:
        return delta
    a, b = state.alias("a"), delta.alias("b")
    j = a.join(b, F.col("a.CustomerId") == F.col("b.CustomerId"), "full_outer")
    na, nb = F.coalesce(F.col("a.n"), F.lit(0)), F.coalesce(F.col("b.n"), F.lit(0))
    n = na + nb
    ma, mb = F.col("a.mean"), F.col("b.mean")
    delta_m = mb - ma
    mean = (F.when(na == 0, mb).when(nb == 0, ma)
            .otherwise(ma + delta_m * nb.cast("double") / n.cast("double")))
    m2 = (F.when(na == 0, F.col("b.m2")).when(nb == 0, F.col("a.m2"))
          .otherwise(F.col("a.m2") + F.col("b.m2")
                     + delta_m * delta_m * na.cast("double") * nb.cast("double") / n.cast("double")))
    total = (F.coalesce(F.col("a.total"), F.lit(0).cast(MONEY_TYPE))
             + F.coalesce(F.col("b.total"), F.lit(0).cast(MONEY_TYPE)))
    return j.select(
        F.coalesce(F.col("a.CustomerId"), F.col("b.CustomerId")).alias("CustomerId"),
        (F.coalesce(F.col("a.rows"), F.lit(0)) + F.coalesce(F.col("b.rows"), F.lit(0))).alias("rows"),
        n.alias("n"), total.cast(MONEY_TYPE).alias("total"), mean.alias("mean"), m2.alias("m2"),
        F.greatest(F.col("a.last_batch_id"), F.col("b.last_batch_id")).alias("last_batch_id"))


def partials_to_features(state: DataFrame) -> DataFrame:
    """The customer aggregate table from merged partials."""
    n = F.col("n")
    return state.select(
        "CustomerId",
        F.col("total").cast("double").alias("total_transaction_amount"),
        F.when(n > 0, F.col("total").cast("double") / n.cast("double")).alias("avg_transaction_amount"),
        F.col("rows").alias("transaction_count"),
        F.when(n >= 2, F.sqrt(F.greatest(F.col("m2"), F.lit(0.0)) / (n - 1))).otherwise(F.lit(0.0))
        .alias("std_transaction_amount"),
        "last_batch_id")


class BucketedTable:
    """A table with one row per key, kept up to date from ingest batches.

    Keys are dealt to hash buckets. An update reads and writes only the buckets
    that new batches touch, in a folder of its own; then one file of the log
    records the batches and the new places of the buckets, whole or not at all.
    A run that stops before that is done again, and a batch that comes late is
    merged when it comes. One task writes a bucket, so their number
    (``riskframe.table.buckets``, 32 by default) should grow with the table; each
    number has a table of its own."""

    LOG = T.StructType([T.StructField("step", T.LongType()), T.StructField("version", T.StringType()),
                        T.StructField("batch", T.LongType()), T.StructField("bucket", T.IntegerType())])

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.key = spark, key
        self.buckets = int(spark.conf.get("riskframe.table.buckets", "32"))
        self.path = f"{path}/{self.buckets}-buckets"

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.LOG).parquet(f"{self.path}/log")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.LOG)

    def rows(self, buckets: set[int] | None = None) -> DataFrame | None:
        """The current rows, of some buckets if given; None before the first update of these."""
        places = self.log().where(F.col("bucket").isNotNull()).groupBy("bucket").agg(F.max_by("version", "step").alias("version"))
        paths = [f"{self.path}/rows/version={r['version']}/bucket={r['bucket']}" for r in places.collect()
                 if buckets is None or r["bucket"] in buckets]
        if not paths:
            return None
        return self.spark.read.option("basePath", f"{self.path}/rows").parquet(*paths).drop("version", "bucket")

    def update(self, feed: DataFrame, summarise: Callable[[DataFrame], DataFrame],
               merge: Callable[[DataFrame | None, DataFrame], DataFrame], batch: str = "BatchId") -> DataFrame:
        """Merge all batches of ``feed`` that are not in the log yet, and return the table.

        ``summarise`` turns feed rows into keyed rows; ``merge`` joins these to the
        current rows (None for none) and leaves one row per key."""
        done = self.log().where(F.col("batch").isNotNull()).select(F.col("batch").alias(batch)).distinct()
        pending = feed.join(done, batch, "left_anti")
        changes = summarise(pending)
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        touched = {r[0] for r in changes.select(bucket).distinct().collect()}
        if not touched:
            current = self.rows()
            return merge(None, changes) if current is None else current
        version, step = "v" + uuid.uuid4().hex[:16], (self.log().agg(F.max("step")).first()[0] or 0) + 1
        merged = merge(self.rows(touched), changes).withColumn("bucket", bucket).repartition("bucket")
        merged.write.partitionBy("bucket").parquet(f"{self.path}/rows/version={version}")
        batches = pending.select(F.lit(step).cast("bigint"), F.lit(version), batch, F.lit(None).cast("int")).distinct()
        places = self.spark.createDataFrame([(step, version, None, b) for b in sorted(touched)], self.LOG)
        places.union(batches).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return self.rows()
