"""What was known about a customer at a moment: spending aggregates of all earlier arrivals.

Arrivals and the moments asked for form one stream, sorted by customer and time;
running totals of it give every moment the rows before it. The stream is dealt
by ranges of (customer, time), so a customer with a third of all rows is spread
over many tasks, and no row is joined to a range of others.

The running figures are sums alone. For the standard deviation, amounts are
taken from the customer's first one: it is part of every history that holds an
amount, so the sums stay accurate however large the amounts, and later rows have
no influence on earlier results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import money, nan_to_null
from riskframe.operators.ranking import running_totals
from riskframe.operators.skew import hot_keys, salted_left_join, split_rows_setting

#: Money is summed exactly as whole units and ten decimals, both in 64-bit integers.
_FRACTION = 10_000_000_000


def _arrivals(tx: DataFrame, key: str, time: str, amount: str) -> DataFrame:
    """One row per customer and instant with the sums that the running totals add up."""
    x = nan_to_null(F.col(amount))
    total = F.coalesce(F.sum(money(F.col(amount))), F.lit(0)).cast("decimal(28,10)")
    instants = tx.where(F.col(key).isNotNull() & F.col(time).isNotNull()).groupBy(F.col(key).alias("key"), F.unix_micros(time).alias("at")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(x).alias("amounts"), total.alias("total"), F.min(x).alias("least"),
        F.avg(x).alias("mean"), (F.var_pop(x) * F.count(x)).alias("spread")).checkpoint()
    first = instants.groupBy("key").agg(
        F.min_by("least", F.when(F.col("amounts") > 0, F.col("at"))).alias("first"), F.count(F.lit(1)).alias("instants"))
    hot = hot_keys(first, "key", "instants", split_rows_setting(tx.sparkSession))
    whole = F.floor("total").cast("bigint")
    part = F.round((F.col("total") - whole.cast("decimal(18,0)")).cast("double") * _FRACTION).cast("bigint")
    shift = F.when(F.col("least") == F.col("mean"), F.col("least")).otherwise(F.col("mean")) - F.col("first")
    return salted_left_join(instants, first.drop("instants"), "key", hot).select(
        "key", "at", F.lit(1).alias("kind"), "rows", "amounts", whole.alias("whole"), part.alias("part"),
        F.coalesce(F.col("amounts") * shift, F.lit(0.0)).alias("sum"),
        F.coalesce(F.col("spread") + F.col("amounts") * shift * shift, F.lit(0.0)).alias("squares"))


def spending_before(tx: DataFrame, asked: DataFrame, key: str = "CustomerId", time: str = "ingested_at",
                    amount: str = "Amount") -> DataFrame:
    """Customer aggregates as they stood at each moment.

    ``asked`` holds a customer (``key``) and a timestamp (``at``) per row. Returns
    its columns with total_transaction_amount (0 when none), avg_transaction_amount
    (null when none), transaction_count and std_transaction_amount (sample; 0 below
    two amounts or when all are equal), over the rows of ``tx`` with the same
    customer and a ``time`` strictly before. NaN amounts are missing. Rows without
    a customer or moment get null."""
    sums = ["rows", "amounts", "whole", "part", "sum", "squares"]
    zero = {"sum": F.lit(0.0), "squares": F.lit(0.0)}
    moments = asked.select(F.col(key).alias("key"), F.unix_micros("at").alias("at")).where(
        F.col("key").isNotNull() & F.col("at").isNotNull()).distinct()
    moments = moments.select("key", "at", F.lit(0).alias("kind"), *[zero.get(c, F.lit(0).cast("bigint")).alias(c) for c in sums])
    stream = _arrivals(tx, key, time, amount).unionByName(moments)
    known = running_totals(stream, ["key"], ["at", "kind"], sums).where(F.col("kind") == 0)
    n = F.col("cum_amounts")
    decimals = F.col("cum_part").cast("decimal(20,0)") * F.lit("0.0000000001").cast("decimal(10,10)")
    total = (F.col("cum_whole").cast("decimal(20,0)") + decimals).cast("double")
    variance = (F.col("cum_squares") - F.col("cum_sum") * F.col("cum_sum") / n) / (n - 1)
    known = known.select(
        F.col("key").alias("_key"), F.col("at").alias("_at"), total.alias("total_transaction_amount"),
        F.when(n > 0, total / n).alias("avg_transaction_amount"), F.col("cum_rows").alias("transaction_count"),
        F.when(n > 1, F.sqrt(F.greatest(variance, F.lit(0.0)))).otherwise(F.lit(0.0)).alias("std_transaction_amount"))
    same = (asked[key] == known["_key"]) & (F.unix_micros(asked["at"]) == known["_at"])
    return asked.join(known, same, "left").drop("_key", "_at")
