"""Proxy-label jobs: RFM clusters, their profile, the per-customer label and
the label landed on every transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import money
from riskframe.operators import customer as cust
from riskframe.operators.cluster_study import cluster_fits, fit_summary
from riskframe.operators.features import parsed_transactions, with_date_parts
from riskframe.operators.labels import ProxyLabel, proxy_label
from riskframe.session import ensure_checkpoint_dir, stored, work_dir
from riskframe.sources.csv_io import write_csv
from riskframe.sources.tables import read_transactions


def label_transactions(spark: SparkSession, data_dir: str) -> ProxyLabel:
    """RFM of the raw feed, clustered and labelled; the customer label table is
    written once to the working folder and read back, so every later use
    reads the same rows instead of re-running the clustering."""
    tx = read_transactions(spark, data_dir)
    result = proxy_label(cust.rfm(tx))
    path = work_dir(spark, "customer_labels", source=data_dir)
    result.customers.write.mode("overwrite").parquet(path)
    result.customers = spark.read.parquet(path)
    return result


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with unscaled RFM and their cluster on standardized RFM."""
    return label_transactions(spark, data_dir).customers.select(
        "CustomerId", "recency", "frequency", "monetary", "cluster")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster: size, mean frequency and monetary value, score and the high-risk flag."""
    return label_transactions(spark, data_dir).profile


def assign_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clustered customers with the proxy risk label."""
    return label_transactions(spark, data_dir).customers


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of customers in each RFM cluster."""
    return label_transactions(spark, data_dir).profile.select("cluster", "customers")


def _labelled_rows(spark, data_dir, rows: DataFrame) -> DataFrame:
    labels = label_transactions(spark, data_dir).customers
    counts = labels.select("CustomerId", F.col("frequency").alias("n"))
    return cust.merge_target(rows, labels, counts=counts)


def proxy_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The proxy label on every transaction (null for null or unclustered customers)."""
    rows = read_transactions(spark, data_dir).select("TransactionId", "ingested_at", "CustomerId")
    return _labelled_rows(spark, data_dir, rows)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per label value over labelled transactions. The label
    counts come from the customer table (frequency), so no join is needed."""
    labels = label_transactions(spark, data_dir).customers
    per = labels.groupBy("is_high_risk").agg(F.sum("frequency").alias("rows"))
    total = per.agg(F.sum("rows")).scalar()
    return per.select("is_high_risk", F.col("rows").cast("bigint").alias("rows"),
                      (F.col("rows") / total).alias("share"))


def proxy_label_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the enriched feature table: RFM of the feature rows (customers
    without a parsed time take no part), clusters, the high-risk flag on every
    row. Writes the customer table and the labelled table (gzipped CSV). Aggregates and
    label reach the transactions in one join, and only the labelled table is
    stored at full length."""
    rows = parsed_transactions(read_transactions(spark, data_dir))
    figures = stored(cust.customer_figures(rows), "proxy_label_build/figures", data_dir)
    result = proxy_label(cust.rfm_of_figures(figures))
    cust_path = work_dir(spark, "proxy_label_build/customers", source=data_dir)
    result.customers.write.mode("overwrite").parquet(cust_path)
    labels = spark.read.parquet(cust_path).select("CustomerId", "is_high_risk")
    per_customer = figures.where(F.col("CustomerId").isNotNull()).drop("last_transaction_time").join(labels, "CustomerId", "left")
    joined = with_date_parts(cust.attach_to_transactions(rows, per_customer, "transaction_count"), rows)
    labelled = stored(joined, "proxy_label_build/labelled", data_dir)
    write_csv(labelled, work_dir(spark, "proxy_label_build/labelled_csv", source=data_dir), compression="gzip")
    return labelled


def cluster_count_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's cluster and silhouette for two to eight clusters, to see how
    well three fit; written with a summary per number of clusters."""
    ensure_checkpoint_dir(spark)
    path = work_dir(spark, "cluster_count_study", source=data_dir)
    cluster_fits(cust.rfm(read_transactions(spark, data_dir)), range(2, 9)).write.mode("overwrite").parquet(path + "/customers")
    found = spark.read.parquet(path + "/customers")
    fit_summary(found).write.mode("overwrite").parquet(path + "/summary")
    return found


BACKTEST_CUTOFF = "2026-01-01 00:00:00"


def proxy_label_backtest(spark: SparkSession, data_dir: str, cutoff: str = BACKTEST_CUTOFF) -> DataFrame:
    """Label customers by their transactions up to the cut-off, and count what they
    did afterwards. A summary per label is written beside it: if the label
    predicts anything, high-risk customers come back less."""
    ensure_checkpoint_dir(spark)
    at = F.lit(cutoff).cast("timestamp_ntz")
    timed = cust.with_event_time(read_transactions(spark, data_dir)).where(F.col("event_time").isNotNull() & F.col("CustomerId").isNotNull())
    history = cust.rfm(timed.where(F.col("event_time") < at), snapshot=at, time_col="event_time")
    later = timed.where(F.col("event_time") >= at).groupBy("CustomerId").agg(
        F.count(F.lit(1)).alias("later_count"), F.sum(money(F.col("Amount"))).cast("double").alias("later_amount"))
    joined = proxy_label(history).customers.join(later, "CustomerId", "left").fillna(0, ["later_count", "later_amount"])
    path = work_dir(spark, "proxy_label_backtest", source=data_dir)
    joined.write.mode("overwrite").parquet(path + "/customers")
    found = spark.read.parquet(path + "/customers")
    found.groupBy("is_high_risk").agg(
        F.count(F.lit(1)).alias("customers"), F.avg((F.col("later_count") > 0).cast("int")).alias("share_returning"),
        F.avg("later_count").alias("mean_later_count"), F.avg("later_amount").alias("mean_later_amount")).write.mode(
        "overwrite").parquet(path + "/summary")
    return found
