"""Population stability of features between a reference period and later periods.

PSI = sum over bins of (share_now - share_ref) * ln(share_now / share_ref).
Bins are the reference period's exact deciles per feature (right-closed,
duplicates merged) plus a bin for missing values; a share of zero on either
side is floored at ``floor`` so empty bins give a finite value. Everything is
counted with aggregates; only the edges (features x bins) are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.ranking import quantiles_from_counts


def population_stability(reference: DataFrame, current: DataFrame, features: Sequence[str], period_col: str,
                         bins: int = 10, floor: float = 1e-4) -> DataFrame:
    """(feature, period, rows, psi) for every period of ``current``."""
    def long_form(df, extra):
        return df.select(*extra, F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
            .alias("_f")).select(*extra, "_f.feature", "_f.value")

    ref = long_form(reference, [])
    counts = (ref.where(F.col("value").isNotNull()).groupBy("feature", "value")
              .agg(F.count(F.lit(1)).alias("cnt")))
    q = quantiles_from_counts(counts, [i / bins for i in range(1, bins)], "feature", "value", "cnt")
    edges = q.groupBy("feature").agg(F.array_sort(F.array_distinct(F.collect_list("value"))).alias("_edges"))

    def binned(df):
        """Rows per feature (and period) and bin; equal values are counted before they are binned."""
        keys = [c for c in df.columns if c != "value"]
        v = F.col("value")
        return (df.groupBy(df.columns).agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(edges), "feature", "left")
                .withColumn("bin", F.when(v.isNull(), F.lit(-1)).otherwise(
                    F.size(F.filter(F.coalesce(F.col("_edges"), F.array().cast("array<double>")),
                                    lambda e: e < v))).cast("int"))
                .groupBy(*keys, "bin").agg(F.sum("n").alias("n")))

    ref_bins = binned(ref).withColumnRenamed("n", "n_ref")
    ref_tot = ref_bins.groupBy("feature").agg(F.sum("n_ref").alias("t_ref"))
    now_bins = binned(long_form(current, [period_col])).withColumnRenamed("n", "n_now")
    now_tot = now_bins.groupBy("feature", period_col).agg(F.sum("n_now").alias("t_now"))
    grid = (now_tot.join(ref_bins.select("feature", "bin"), "feature")
            .unionByName(now_bins.select("feature", period_col, "bin").join(now_tot, ["feature", period_col]))
            .select("feature", period_col, "bin", "t_now").distinct())
    cells = (grid.join(now_bins, ["feature", period_col, "bin"], "left")
             .join(ref_bins, ["feature", "bin"], "left").join(ref_tot, "feature", "left"))
    a = F.greatest(F.coalesce(F.col("n_now"), F.lit(0)) / F.col("t_now"), F.lit(floor))
    e = F.greatest(F.coalesce(F.col("n_ref"), F.lit(0)) / F.col("t_ref"), F.lit(floor))
    return (cells.groupBy("feature", period_col).agg(F.first("t_now").alias("rows"),
                                                    F.sum((a - e) * F.ln(a / e)).alias("psi"))
            .select("feature", period_col, F.col("rows").cast("bigint").alias("rows"), "psi"))
