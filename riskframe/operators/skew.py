"""Many-to-one left joins that stay balanced when one key holds a large share
of the rows.

A shuffled join sends every row of a key to one task, so an aggregator
account with a third of all transactions would make one task do a third of
the work. Keys whose row count is known (the customer tables carry it) and
exceeds ``split_rows`` are split: their right-hand row is replicated
``ceil(count / split_rows)`` times, and each left row picks one replica by a
hash of its own columns. The table of hot keys has at most
``total_rows / split_rows`` rows, a bound that holds by construction, so it is
safe to broadcast. Spark's adaptive skew-join splitting remains on as a
second line of defence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SPLIT_ROWS = 4_000_000
#: Rows with a null key match nothing; they are spread over so many join keys.
NULL_SPLITS = 10_000


def split_rows_setting(spark, default: int = DEFAULT_SPLIT_ROWS) -> int:
    return int(spark.conf.get("riskframe.skew.splitRows", str(default)))


def hot_keys(counts: DataFrame, key: str, count_col: str, split_rows: int) -> DataFrame:
    """Keys with more than ``split_rows`` rows and the number of splits each needs."""
    return (counts.where(F.col(count_col) > split_rows)
            .select(key, F.ceil(F.col(count_col) / F.lit(split_rows)).cast("int").alias("_splits")))


def salted_left_join(left: DataFrame, right: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """``left`` LEFT JOIN ``right`` USING (key), with hot keys split.

    ``right`` has at most one row per key; ``hot`` is (key, _splits) for the
    keys to split and is broadcast (its size is bounded by the caller's
    ``split_rows``). Output columns: left's, then right's non-key columns.
    """
    hot_b = F.broadcast(hot)
    salted_left = (left.join(hot_b, key, "left")
                   .withColumn("_salt", F.when(F.col(key).isNull() | F.col("_splits").isNotNull(),
                                               F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]),
                                                      F.coalesce("_splits", F.lit(NULL_SPLITS))))
                               .otherwise(F.lit(0)).cast("int"))
                   .drop("_splits"))
    salted_right = (right.join(hot_b, key, "left")
                    .withColumn("_salt", F.explode(F.sequence(
                        F.lit(0), (F.coalesce(F.col("_splits"), F.lit(1)) - 1).cast("int"))))
                    .drop("_splits"))
    # Hashing the right side, one row per key, spares sorting the wide left rows in memory.
    joined = salted_left.join(salted_right.hint("shuffle_hash"), [key, "_salt"], "left")
    right_cols = [c for c in right.columns if c != key]
    return joined.select(*left.columns, *right_cols)
