"""Hot-key salted joins give exactly the plain left join's rows, with the hot
customer split into several join keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskframe.operators import customer as cust
from riskframe.operators.skew import hot_keys, salted_left_join
from riskframe.sources.tables import read_transactions


def _sorted_rows(df):
    def norm(v):
        return None if isinstance(v, float) and v != v else v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=str)


def test_salted_enrichment_equals_plain_join(spark, small_dir):
    tx = read_transactions(spark, small_dir)
    aggs = cust.customer_aggregates(tx)
    hot = hot_keys(aggs, "CustomerId", "transaction_count", split_rows=50)
    splits = {r["CustomerId"]: r["_splits"] for r in hot.collect()}
    assert splits and max(splits.values()) > 2
    salted = cust.enrich_transactions(tx, split_rows=50)
    plain = tx.join(aggs, "CustomerId", "left").select(*tx.columns, *[c for c in aggs.columns if c != "CustomerId"])
    assert salted.count() == tx.count()
    assert _sorted_rows(salted) == _sorted_rows(plain)


def test_transactions_are_not_sorted_for_the_join(spark, small_dir):
    """Sorting holds a task's transactions in memory; hashing the customers does not."""
    plan = cust.enrich_transactions(read_transactions(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_salted_label_join_keeps_nulls_and_unknowns(spark):
    rows = [(i, 1 if i < 60 else (2 if i < 70 else None)) for i in range(80)] + [(100, 3)]
    tx = spark.createDataFrame(rows, "TransactionId long, CustomerId long")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "CustomerId long, is_high_risk int")
    counts = tx.where(F.col("CustomerId").isNotNull()).groupBy("CustomerId").agg(F.count(F.lit(1)).alias("n"))
    out = {r["TransactionId"]: r["is_high_risk"] for r in
           cust.merge_target(tx, labels, counts=counts, split_rows=7).collect()}
    assert len(out) == 81
    assert all(out[i] == 1 for i in range(60)) and all(out[i] == 0 for i in range(60, 70))
    assert all(out[i] is None for i in range(70, 80)) and out[100] is None
    hot = hot_keys(counts, "CustomerId", "n", 7)
    direct = salted_left_join(tx, labels, "CustomerId", hot)
    assert direct.count() == 81
