"""How well different numbers of customer clusters fit."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.kmeans import DeterministicKMeans, fit_counts, squared_distances
from riskframe.operators.labels import RFM_COLUMNS, standardized


def cluster_fits(rfm: DataFrame, counts: Iterable[int], key: str = "CustomerId", seed: int = 42) -> DataFrame:
    """(k, key, cluster, distance, other_distance, silhouette) of every customer for each number of clusters.

    Distances are Euclidean, on standardized recency, frequency and monetary, to
    the own centre and to the nearest other one; the silhouette is
    (other - own) / other. A k above the number of distinct points is left out.
    All fits read one checkpointed point table; only their centres reach the driver.
    """
    columns = [f"z_{c}" for c in RFM_COLUMNS]
    points = DeterministicKMeans(seed=seed).prepare(standardized(rfm.checkpoint(), key), key, columns)
    counts = sorted(counts)
    distinct = points.select(*columns).distinct().limit(max(counts)).count()
    possible = [k for k in counts if k <= distinct]
    fits = []
    for k, centres in (fit_counts(points, key, columns, possible, seed) if possible else {}).items():
        ordered = F.array_sort(F.transform(squared_distances(columns, centres), lambda d, i: F.struct(d.alias("d"), i.alias("i"))))
        fits.append(F.struct(F.lit(k).alias("k"), ordered[0]["i"].cast("int").alias("cluster"),
                             F.sqrt(ordered[0]["d"]).alias("distance"), F.sqrt(ordered[1]["d"]).alias("other_distance")))
    empty = "array<struct<k:int,cluster:int,distance:double,other_distance:double>>"
    found = points.select(key, F.explode(F.array(*fits).cast(empty)).alias("f")).select("f.k", key, "f.cluster", "f.distance", "f.other_distance")
    return found.withColumn("silhouette", (F.col("other_distance") - F.col("distance")) / F.col("other_distance"))


def fit_summary(fits: DataFrame) -> DataFrame:
    """(k, sizes by cluster, mean_silhouette, total_squared_distance) per number of clusters."""
    squared = F.col("distance") * F.col("distance")
    sizes = fits.groupBy("k", "cluster").agg(F.count(F.lit(1)).alias("size"), F.sum("silhouette").alias("s"), F.sum(squared).alias("d"))
    return sizes.groupBy("k").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("cluster", "size"))), lambda c: c["size"]).alias("sizes"),
        (F.sum("s") / F.sum("size")).alias("mean_silhouette"), F.sum("d").alias("total_squared_distance"))
