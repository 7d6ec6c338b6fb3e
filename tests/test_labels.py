"""Proxy label: hand-checked fixture, k-means fixed point, partition invariance."""

from __future__ import annotations

import hashlib
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from riskframe.operators import customer as cust
from riskframe.operators.labels import RFM_COLUMNS, proxy_label
from riskframe.operators.features import feature_table
from riskframe.plans.labels import proxy_label_backtest, proxy_label_build, proxy_target
from riskframe.session import work_dir
from riskframe.sources.tables import read_transactions

FIXTURE = [
    (1, 101, 100.0, "2025-12-01 10:00:00"), (2, 101, 150.0, "2025-12-01 12:00:00"),
    (3, 102, 200.0, "2025-12-02 09:30:00"), (4, 102, 300.0, "2025-12-02 15:45:00"),
    (5, 102, 250.0, "2025-12-03 11:20:00"), (6, 103, 400.0, "2025-12-03 08:00:00"),
]


def test_fixture_rfm_and_label(spark):
    tx = spark.createDataFrame(FIXTURE, "TransactionId bigint, CustomerId bigint, Amount double, TransactionStartTime string")
    rfm = {r["CustomerId"]: r for r in cust.rfm(tx).collect()}
    assert (rfm[101]["recency"], rfm[102]["recency"], rfm[103]["recency"]) == (2, 1, 1)
    assert (rfm[101]["frequency"], rfm[102]["monetary"]) == (2, 750.0)
    agg = {r["CustomerId"]: r for r in cust.customer_aggregates(tx).collect()}
    assert abs(agg[101]["std_transaction_amount"] - 35.355339) < 1e-6
    assert agg[103]["std_transaction_amount"] == 0.0
    result = proxy_label(cust.rfm(tx))
    labels = {r["CustomerId"]: r["is_high_risk"] for r in result.customers.collect()}
    assert labels == {101: 1, 102: 0, 103: 0}
    scores = sorted(r["score"] for r in result.profile.collect())
    assert scores == [126.0, 200.5, 376.5]


def _fixed_point_holds(customers: pd.DataFrame) -> bool:
    x = customers[RFM_COLUMNS].to_numpy(dtype=float)
    std = x.std(axis=0)
    z = np.where(std > 0, (x - x.mean(axis=0)) / np.where(std > 0, std, 1), 0.0)
    labels = customers["cluster"].to_numpy()
    k = labels.max() + 1
    centres = np.array([z[labels == j].mean(axis=0) for j in range(k)])
    if any((labels == j).sum() == 0 for j in range(k)):
        return False
    d = ((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    best = d.min(axis=1)
    own = d[np.arange(len(z)), labels]
    return bool(np.all(own <= best + 1e-9))


def test_kmeans_fixed_point_and_partition_invariance(spark, small_dir):
    tx = read_transactions(spark, small_dir)
    first = proxy_label(cust.rfm(tx)).customers.toPandas().sort_values("CustomerId").reset_index(drop=True)
    assert _fixed_point_holds(first)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = proxy_label(cust.rfm(tx.repartition(5))).customers.toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    second = second.sort_values("CustomerId").reset_index(drop=True)
    pd.testing.assert_frame_equal(first, second, check_dtype=False)


def _made_up_feed(spark, later):
    """Made-up feed: three kinds of customers before the cut-off, and `later` transactions after it."""
    before = [(c, "2025-12-%02d 10:00:00" % (1 + c % 3 * 12 + i), 10.0 ** (c % 3) * (1 + c)) for c in range(9) for i in range(1 + c % 3)]
    rows = before + later + [(None, "2025-12-05 10:00:00", 1.0), (77, "not a time", 5.0), (3, "2025-12-31T23:59:59Z", float("nan"))]
    rows = [(i, c, t, a, None) for i, (c, t, a) in enumerate(rows)]
    return spark.createDataFrame(rows, "TransactionId bigint, CustomerId bigint, TransactionStartTime string, Amount double, ingested_at timestamp")


def test_backtest_of_the_label(spark, tmp_path):
    later = [(1, "2026-01-01 00:00:00", 5.0), (1, "2026-01-09 08:00:00", 2.5), (50, "2026-01-02", 9.0)]
    results = []
    for name, rows in (("with", later), ("without", [])):
        _made_up_feed(spark, rows).write.parquet(str(tmp_path / name / "transactions.parquet"))
        results.append({r.CustomerId: r for r in proxy_label_backtest(spark, str(tmp_path / name)).collect()})
    found, without = results
    assert set(found) == set(without) == set(range(9))
    assert (found[1].later_count, found[1].later_amount) == (2, 7.5) and found[2].later_count == 0
    assert all((r.recency, r.frequency, r.monetary, r.cluster, r.is_high_risk) == tuple(without[c])[1:6] for c, r in found.items())
    assert (found[3].frequency, found[3].recency, found[3].monetary) == (2, 0, 4.0)
    assert _fixed_point_holds(pd.DataFrame([r.asDict() for r in found.values()]))


def test_proxy_label_reaches_every_transaction(spark, tmp_path):
    """The made-up customers that spend least often and least are the high-risk ones, on each of their rows."""
    _made_up_feed(spark, []).write.parquet(str(tmp_path / "transactions.parquet"))
    rows = proxy_target(spark, str(tmp_path)).collect()
    assert len(rows) == 21 and all(r.is_high_risk is None for r in rows if r.CustomerId in (None, 77))
    by_kind = {c % 3: {r.is_high_risk for r in rows if r.CustomerId == c} for c in range(3)}
    assert by_kind[0] == {1} and by_kind[2] == {0}


def test_labelled_features_are_stored_once(spark, tmp_path):
    """Label and aggregates equal those found apart, and no second table as long as the feed is kept."""
    feed = _made_up_feed(spark, [(1, "2026-01-09 08:00:00", 2.5), (None, "2026-02-01", 1.0)])
    feed.withColumn("ingested_at", F.lit("2026-01-01").cast("timestamp")).write.parquet(str(tmp_path / "transactions.parquet"))
    tx = read_transactions(spark, str(tmp_path))
    built = proxy_label_build(spark, str(tmp_path))
    labels = proxy_label(cust.rfm(feature_table(tx))).customers
    expected = cust.merge_target(feature_table(tx), labels)
    assert built.columns == expected.columns
    assert sorted(map(str, built.collect())) == sorted(map(str, expected.collect()))
    base = Path(work_dir(spark, "proxy_label_build").removeprefix("file:"))
    tables = {f.parent for f in base.rglob(f"{hashlib.sha1(str(tmp_path).encode()).hexdigest()[:12]}/**/*.parquet")}
    assert [spark.read.parquet(str(t)).count() for t in tables].count(tx.count()) == 1
