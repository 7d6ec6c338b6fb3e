"""Exact Kendall tau-b without a self-join and without one task holding all rows.

With S = C - D = sum over unordered row pairs of sign(da) * sign(db):

1. Rows collapse to distinct points (a, b) with weights w.
2. Distinct a-values are cut into contiguous chunks of about ``chunk_points``
   points (running totals over a, so chunks are fixed by the data alone).
3. Pairs inside one chunk: Knight's O(m log m) algorithm per chunk
   (``applyInPandas``), S = n0 - n1 - n2 + n3 - 2 * (weighted inversions).
4. Pairs in different chunks have sign(da) = sign(chunk difference). Points
   are range-partitioned on b; inside each partition Knight's algorithm on
   (b, chunk) counts its pairs; pairs across b-partitions come from running
   sums over the weights per (partition, chunk).

T_a, T_b (tied pairs) and n0 come from plain aggregates. Per-task memory is
bounded by ``chunk_points`` and the range-partition size on b (plus the
number of distinct a values that share a single b value, since equal b
values stay in one partition).
"""

from __future__ import annotations

import math
import sys
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators.ranking import running_totals

# The pandas functions below run on executors; shipping this module's helpers
# by value means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _pairs(w: np.ndarray) -> int:
    w = w.astype(object)
    return int(sum(x * (x - 1) // 2 for x in w))


def weighted_inversions(b: np.ndarray, w: np.ndarray) -> int:
    """sum of w_i * w_j over i < j with b_i > b_j, by bottom-up merge levels
    (each level one lexsort), O(n log^2 n) and vectorized."""
    n = len(b)
    total = 0
    idx = np.arange(n)
    size = 1
    while size < n:
        pair = idx // (2 * size)
        right = (idx // size) % 2
        # Sort by block pair, then b; on equal b the left element first, so
        # "left weight up to here" counts left elements with b <= b_j.
        order = np.lexsort((right, b, pair))
        p_sorted, r_sorted = pair[order], right[order]
        w_left = np.where(r_sorted == 0, w[order], 0)
        cum_left = np.cumsum(w_left.astype(object)) if w.dtype == object else np.cumsum(w_left)
        start = np.searchsorted(p_sorted, p_sorted, side="left")
        before = np.where(start > 0, cum_left[start - 1], 0)
        left_le = cum_left - before
        left_total = np.zeros(int(pair.max()) + 1, dtype=cum_left.dtype)
        np.add.at(left_total, pair, np.where(right == 0, w, 0))
        mask = r_sorted == 1
        cross = (left_total[p_sorted[mask]] - left_le[mask]) * w[order][mask]
        total += int(cross.sum())
        size *= 2
    return total


def knight_s(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> int:
    """Weighted S = C - D over all pairs of rows, where each point stands for
    ``w`` identical rows."""
    if len(x) < 2:
        return 0
    w = w.astype(np.int64)
    order = np.lexsort((y, x))
    x, y, w = x[order], y[order], w[order]
    big = int(w.sum()) > 3_000_000_000
    wv = w.astype(object) if big else w
    total = int(w.sum())
    n0 = total * (total - 1) // 2
    n1 = _pairs(pd.Series(w).groupby(x).sum().to_numpy())
    n2 = _pairs(pd.Series(w).groupby(y).sum().to_numpy())
    n3 = _pairs(pd.Series(w).groupby([x, y]).sum().to_numpy())
    _, y_rank = np.unique(y, return_inverse=True)
    swaps = weighted_inversions(y_rank, wv)
    return n0 - n1 - n2 + n3 - 2 * swaps


_S_SCHEMA = T.StructType([T.StructField("s", T.DecimalType(38, 0))])


def _pairs_across(cells: DataFrame) -> DataFrame:
    """S of pairs whose points lie in different partitions, from the weights m per (part, chunk).

    Every b of an earlier partition is smaller. So a cell is concordant with the
    rows of earlier partitions in lower chunks, and discordant with those in
    higher ones: one running sum along the partitions of each chunk, then one
    along the chunks of each partition."""
    wide, first = "decimal(38,0)", Window.unboundedPreceding
    parts = F.explode(F.sequence(F.lit(0), F.coalesce(cells.agg(F.max("part")).scalar(), F.lit(0)))).alias("part")
    grid = cells.select("chunk").distinct().select("chunk", parts).join(cells.select("part", "chunk", "m"), ["part", "chunk"], "left")
    earlier = F.coalesce(F.sum("m").over(Window.partitionBy("chunk").orderBy("part").rowsBetween(first, -1)), F.lit(0)).cast(wide)
    row = Window.partitionBy("part")
    lower = F.coalesce(F.sum("earlier").over(row.orderBy("chunk").rowsBetween(first, -1)), F.lit(0)).cast(wide)
    balance = 2 * F.col("lower") + F.col("earlier") - F.col("all")
    sums = grid.withColumn("earlier", earlier).withColumns({"lower": lower, "all": F.sum("earlier").over(row).cast(wide)})
    return sums.where(F.col("m") > 0).agg(F.sum((F.col("m").cast("decimal(19,0)") * balance.cast("decimal(19,0)")).cast(wide)).alias("s"))


def kendall_tau_b(df: DataFrame, a: str, b: str, chunk_points: int = 500_000,
                  num_partitions: int | None = None) -> DataFrame:
    """One row: n (rows with both present), s = C - D, and tau_b (null below 2
    rows or when a side is constant). The four totals that make up the result
    are computed on the cluster; only those scalars reach the driver."""
    spark = df.sparkSession
    rows = df.select(F.col(a).cast("double").alias("a"), F.col(b).cast("double").alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    points = rows.groupBy("a", "b").agg(F.count(F.lit(1)).alias("w")).checkpoint(eager=True)

    per_a = points.groupBy("a").agg(F.count(F.lit(1)).alias("m"), F.sum("w").alias("wa"))
    # Chunks of about chunk_points points in a-order. An a value with more
    # points than that gets a chunk of its own (odd id, still in order); its
    # inner pairs are all tied in a, so chunks holding one a value are skipped
    # by the within-chunk step and no group is larger than chunk_points.
    base = ((F.col("cum_m") - F.col("m")) / F.lit(chunk_points)).cast("long")
    chunk_of_a = F.when(F.col("m") > chunk_points, base * 2 + 1).otherwise(base * 2)
    chunks = running_totals(per_a.withColumn("_g", F.lit(0)), ["_g"], ["a"], ["m"]).select(
        "a", chunk_of_a.alias("chunk"))
    located = points.join(chunks, "a").checkpoint(eager=True)
    mixed = (located.groupBy("chunk").agg(F.count_distinct("a").alias("_na"))
             .where(F.col("_na") > 1).select("chunk"))

    def within(pdf: pd.DataFrame) -> pd.DataFrame:
        s = knight_s(pdf["a"].to_numpy(), pdf["b"].to_numpy(), pdf["w"].to_numpy())
        return pd.DataFrame({"s": [Decimal(s)]})

    s_within = (located.join(mixed, "chunk", "left_semi").groupBy("chunk")
                .applyInPandas(within, _S_SCHEMA).agg(F.sum("s").alias("s")))

    cells_schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("chunk", T.LongType()),
                                 T.StructField("m", T.LongType()), T.StructField("s", T.DecimalType(38, 0))])

    def by_b(batches):
        frames = [pdf for pdf in batches if not pdf.empty]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        part = TaskContext.get().partitionId()
        s = knight_s(pdf["b"].to_numpy(), pdf["chunk"].to_numpy(), pdf["w"].to_numpy())
        cells = pdf.groupby("chunk", as_index=False)["w"].sum()
        yield pd.DataFrame({"part": part, "chunk": cells["chunk"], "m": cells["w"],
                            "s": [Decimal(s)] + [Decimal(0)] * (len(cells) - 1)})

    by_value = located.select("b", "chunk", "w")
    ranged = by_value.repartitionByRange(num_partitions, "b") if num_partitions else by_value.repartitionByRange("b")
    cells = ranged.sortWithinPartitions("b").mapInPandas(by_b, cells_schema).checkpoint(eager=True)
    dec = "decimal(38,0)"

    s_local = cells.agg(F.sum("s").alias("s"))
    s_cells = _pairs_across(cells)
    n = points.agg(F.sum("w")).collect()[0][0] or 0
    t_a = per_a.agg(F.sum(F.col("wa").cast(dec) * (F.col("wa") - 1) / 2)).collect()[0][0] or 0
    t_b = points.groupBy("b").agg(F.sum("w").alias("wb")).agg(
        F.sum(F.col("wb").cast(dec) * (F.col("wb") - 1) / 2)).collect()[0][0] or 0
    total_s = sum(int(part.collect()[0][0] or 0) if part.take(1) else 0 for part in (s_within, s_local, s_cells))
    n0 = n * (n - 1) // 2
    denom = math.sqrt(float(n0 - int(t_a)) * float(n0 - int(t_b)))
    tau = total_s / denom if n >= 2 and denom > 0 else None
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("s", T.DecimalType(38, 0)),
                           T.StructField("tau_b", T.DoubleType())])
    return spark.createDataFrame([(int(n), Decimal(total_s), tau)], schema)
