"""Proxy risk label from recency / frequency / monetary (RFM) clusters.

Customers are standardized on RFM (population std; a constant figure becomes
0), grouped into k clusters by deterministic k-means, and the cluster with the
lowest average of mean frequency and mean monetary value (unscaled) is the
high-risk one. That rule averages a count with a money amount, so money
dominates; it defines the label and is kept as is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.kmeans import DeterministicKMeans, KMeansResult, nearest

RFM_COLUMNS = ["recency", "frequency", "monetary"]


@dataclass
class ProxyLabel:
    customers: DataFrame       # key, recency, frequency, monetary, cluster, is_high_risk
    profile: DataFrame         # cluster, customers, mean_frequency, mean_monetary, score, is_high_risk_cluster
    high_risk_cluster: int
    kmeans: KMeansResult


def standardized(rfm: DataFrame, key: str = "CustomerId") -> DataFrame:
    """Population-standardized RFM (z_recency, ...) for customers with all three present."""
    pts = rfm.where(F.col("recency").isNotNull())
    aggs = []
    for c in RFM_COLUMNS:
        aggs += [F.avg(F.col(c).cast("decimal(38,10)")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    stats = pts.agg(*aggs).collect()[0]
    cols = {}
    for c in RFM_COLUMNS:
        mean, std = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or not std:
            cols[f"z_{c}"] = F.lit(0.0)
        else:
            cols[f"z_{c}"] = (F.col(c).cast("double") - F.lit(float(mean))) / F.lit(float(std))
    return pts.withColumns(cols)


def cluster_profile(clustered: DataFrame, k: int) -> tuple[DataFrame, int]:
    """Per cluster: size, mean frequency and monetary (unscaled), score and the
    high-risk flag (lowest score, ties to the lower id). One row per cluster."""
    prof = clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("frequency").cast("double")).alias("mean_frequency"),
        F.avg(F.col("monetary").cast("decimal(38,10)")).cast("double").alias("mean_monetary"))
    prof = prof.withColumn("score", (F.col("mean_frequency") + F.col("mean_monetary")) / 2)
    rows = sorted(prof.collect(), key=lambda r: (r["score"], r["cluster"]))
    high = int(rows[0]["cluster"])
    return prof.withColumn("is_high_risk_cluster", F.col("cluster") == F.lit(high)), high


def proxy_label(rfm: DataFrame, key: str = "CustomerId", k: int = 3, seed: int = 42) -> ProxyLabel:
    """Cluster customers on standardized RFM and flag the high-risk cluster.

    The per-customer table is checkpointed first: standardization, the
    k-means steps, the profile and the labels all read it."""
    rfm = rfm.checkpoint(eager=True)
    z = standardized(rfm, key)
    zcols = [f"z_{c}" for c in RFM_COLUMNS]
    km = DeterministicKMeans(k=k, seed=seed)
    pts = km.prepare(z.select(key, *zcols), key, zcols)
    result = km.fit(pts, key, zcols)
    assigned = pts.select(key, nearest(zcols, result.centres).alias("cluster"))
    clustered = rfm.join(assigned, key, "inner").select(key, *RFM_COLUMNS, "cluster")
    profile, high = cluster_profile(clustered, k)
    customers = clustered.withColumn("is_high_risk", (F.col("cluster") == F.lit(high)).cast("int"))
    return ProxyLabel(customers, profile.select("cluster", F.col("customers").cast("bigint").alias("customers"),
                                                "mean_frequency", "mean_monetary", "score", "is_high_risk_cluster"),
                      high, result)
