"""Per-customer figures: spending aggregates, snapshot date and RFM.

All are one ``groupBy(CustomerId)`` with map-side partial aggregation, so a
customer holding a large share of the rows costs one partial row per map task,
not one giant group. Money is summed as an exact decimal so totals do not
depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import days_between, money, nan_to_null, parse_event_time
from riskframe.operators.skew import hot_keys, salted_left_join, split_rows_setting

AGGREGATE_COLUMNS = ["total_transaction_amount", "avg_transaction_amount", "transaction_count",
                     "std_transaction_amount"]


def with_event_time(df: DataFrame, time_col: str = "TransactionStartTime", out_col: str = "event_time") -> DataFrame:
    """Add the parsed event time; text columns are parsed, timestamps cast."""
    dt = df.schema[time_col].dataType.simpleString()
    parsed = parse_event_time(F.col(time_col)) if dt == "string" else F.col(time_col).cast("timestamp_ntz")
    return df.withColumn(out_col, parsed)


def spending_aggregates(amount: str = "Amount") -> list[Column]:
    """Sum (0 when none), mean, row count and sample std (0 below two values) of
    the amount; NaN counts as missing."""
    a = money(F.col(amount))
    x = nan_to_null(F.col(amount))
    return [F.coalesce(F.sum(a), F.lit(0)).cast("double").alias("total_transaction_amount"),
            F.try_divide(F.sum(a).cast("double"), F.count(x)).alias("avg_transaction_amount"),
            F.count(F.lit(1)).alias("transaction_count"),
            F.coalesce(F.stddev_samp(x), F.lit(0.0)).alias("std_transaction_amount")]


def customer_aggregates(tx: DataFrame, key: str = "CustomerId", amount: str = "Amount") -> DataFrame:
    """One row per non-null customer with total, mean, count and std of the amount."""
    return tx.where(F.col(key).isNotNull()).groupBy(key).agg(*spending_aggregates(amount))


def snapshot_date(tx: DataFrame, time_col: str = "TransactionStartTime") -> DataFrame:
    """One row: the latest event time plus exactly one day (null if none parses)."""
    timed = with_event_time(tx, time_col)
    return timed.agg((F.max("event_time") + F.expr("INTERVAL 1 DAY")).cast("timestamp_ntz").alias("snapshot"))


def snapshot_value(tx: DataFrame, time_col: str = "TransactionStartTime") -> Column:
    """The snapshot as a scalar subquery: planned once, inlined as a constant."""
    return snapshot_date(tx, time_col).scalar()


def rfm(tx: DataFrame, snapshot: Column | None = None, key: str = "CustomerId",
        time_col: str = "TransactionStartTime", amount: str = "Amount",
        keep_last_time: bool = False) -> DataFrame:
    """Recency (whole days from the last event to the snapshot, floored),
    frequency (rows) and monetary (signed sum) per non-null customer.

    ``snapshot`` defaults to the table's latest event time plus one day."""
    timed = with_event_time(tx, time_col)
    snap = snapshot if snapshot is not None else snapshot_value(tx, time_col)
    per = (timed.where(F.col(key).isNotNull()).groupBy(key)
           .agg(F.max("event_time").alias("last_transaction_time"),
                F.count(F.lit(1)).alias("frequency"),
                F.coalesce(F.sum(money(F.col(amount))), F.lit(0)).cast("double").alias("monetary")))
    out = per.select(key, "last_transaction_time", days_between(F.col("last_transaction_time"), snap).alias("recency"),
                     "frequency", "monetary")
    cols = [key] + (["last_transaction_time"] if keep_last_time else []) + ["recency", "frequency", "monetary"]
    return out.select(*cols)


def customer_figures(tx: DataFrame, key: str = "CustomerId", time_col: str = "TransactionStartTime",
                     amount: str = "Amount") -> DataFrame:
    """Spending aggregates and last event time per customer, in one pass; rows
    without a customer form a group with a null key, as the snapshot depends on them too."""
    return with_event_time(tx, time_col).groupBy(key).agg(
        *spending_aggregates(amount), F.max("event_time").alias("last_transaction_time"))


def rfm_of_figures(figures: DataFrame, key: str = "CustomerId") -> DataFrame:
    """The rows of :func:`rfm` from :func:`customer_figures`."""
    snapshot = figures.agg((F.max("last_transaction_time") + F.expr("INTERVAL 1 DAY")).cast("timestamp_ntz")).scalar()
    return figures.where(F.col(key).isNotNull()).select(
        key, days_between(F.col("last_transaction_time"), snapshot).alias("recency"),
        F.col("transaction_count").alias("frequency"), F.col("total_transaction_amount").alias("monetary"))


def attach_to_transactions(tx: DataFrame, per_customer: DataFrame, count_col: str, key: str = "CustomerId",
                           drop_count: bool = False, split_rows: int | None = None) -> DataFrame:
    """Left-join per-customer columns onto every transaction, splitting
    customers whose row count (``count_col``) makes their join task too large.
    Row count and input columns are unchanged."""
    split = split_rows or split_rows_setting(tx.sparkSession)
    hot = hot_keys(per_customer, key, count_col, split)
    right = per_customer.drop(count_col) if drop_count else per_customer
    return salted_left_join(tx, right, key, hot)


def enrich_transactions(tx: DataFrame, key: str = "CustomerId", amount: str = "Amount",
                        split_rows: int | None = None) -> DataFrame:
    """Every transaction with its customer's aggregates (null for a null customer)."""
    aggs = customer_aggregates(tx, key, amount)
    return attach_to_transactions(tx, aggs, "transaction_count", key, split_rows=split_rows)


def merge_target(tx: DataFrame, labels: DataFrame, key: str = "CustomerId", label: str = "is_high_risk",
                 counts: DataFrame | None = None, split_rows: int | None = None) -> DataFrame:
    """Attach only the label column of a per-customer label table; unknown
    customers get null. ``counts`` (key, n) lets hot customers be split."""
    right = labels.select(key, label)
    if counts is None:
        return tx.join(right, key, "left").select(*tx.columns, label)
    split = split_rows or split_rows_setting(tx.sparkSession)
    hot = hot_keys(counts, key, "n", split)
    return salted_left_join(tx, right, key, hot)
