"""Global running totals, ranks and exact quantiles without a single-task window.

A window with no partition (or one per class) sends every row to one task.
Instead, rows are range-partitioned on (group, order) keys and sorted inside
each partition; a pandas pass adds partition-local running sums; the small
table of per-partition totals (one row per partition and group) gives each
partition its offset. The partition assignment is fixed by a reliable
checkpoint, so a retried task cannot move rows between partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.session import ensure_checkpoint_dir


def running_totals(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                   sum_cols: Sequence[str], num_partitions: int | None = None,
                   descending: bool = False) -> DataFrame:
    """Add ``cum_<c>`` for each ``c`` in ``sum_cols``: the sum of ``c`` over the
    rows of the same group up to and including this row, in ``order_cols``
    order (ascending, or descending when asked). Group columns must not be null;
    ties in the order keys are summed in an unspecified order, so callers pass
    keys that are unique within a group."""
    group_cols, order_cols, sum_cols = list(group_cols), list(order_cols), list(sum_cols)
    ensure_checkpoint_dir(df.sparkSession)
    order_exprs = [F.col(c) for c in group_cols] + [F.col(c).desc() if descending else F.col(c).asc()
                                                   for c in order_cols]
    # Without an explicit count, adaptive execution may merge adjacent ranges
    # of a small input; merged partitions stay in global order.
    ranged = (df.repartitionByRange(num_partitions, *order_exprs) if num_partitions
              else df.repartitionByRange(*order_exprs))
    parted = ranged.sortWithinPartitions(*order_exprs)

    local_fields = [T.StructField(f"_local_{c}", df.schema[c].dataType) for c in sum_cols]
    out_schema = T.StructType(df.schema.fields + [T.StructField("_part", T.IntegerType())] + local_fields)

    def local_sums(batches):
        part = TaskContext.get().partitionId()
        carry_key, carry = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            if group_cols:
                cs = pdf.groupby(group_cols, sort=False, dropna=False)[sum_cols].cumsum()
                if carry_key is not None:
                    # Rows are sorted by group, so the group continuing from the
                    # previous batch is a prefix of this one.
                    first_group = np.logical_and.reduce(
                        [pdf[c].to_numpy() == k for c, k in zip(group_cols, carry_key)])
                    for c in sum_cols:
                        cs.loc[first_group, c] += carry[c]
                carry_key = tuple(pdf[group_cols].iloc[-1])
            else:
                cs = pdf[sum_cols].cumsum()
                if carry is not None:
                    for c in sum_cols:
                        cs[c] += carry[c]
                carry_key = ()
            carry = {c: cs[c].iloc[-1] for c in sum_cols}  # by column, so whole numbers stay exact
            out = pdf.assign(_part=part)
            for c in sum_cols:
                out[f"_local_{c}"] = cs[c].to_numpy()
            yield out

    local = parted.mapInPandas(local_sums, out_schema).checkpoint(eager=True)
    totals = local.groupBy(*group_cols, "_part").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, "_part",
                            *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}")
                              for c in sum_cols])
    # One row per partition and group: small enough for every task.
    joined = local.join(F.broadcast(offsets), on=[*group_cols, "_part"], how="inner")
    return joined.select(*df.columns,
                         *[(F.col(f"_off_{c}") + F.col(f"_local_{c}")).cast(df.schema[c].dataType).alias(f"cum_{c}")
                           for c in sum_cols])


def row_numbers(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                out_col: str = "row_index", num_partitions: int | None = None) -> DataFrame:
    """0-based position of each row within its group in ``order_cols`` order.
    The order keys must be unique within a group."""
    ones = df.withColumn("_one", F.lit(1).cast("long"))
    ranked = running_totals(ones, group_cols, order_cols, ["_one"], num_partitions)
    return ranked.withColumn(out_col, F.col("cum__one") - 1).drop("_one", "cum__one")


def value_counts_long(long_df: DataFrame, group_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Count rows per (group, value), dropping null values. Repeated values
    collapse here, so a value held by a third of the rows is a single row."""
    return (long_df.where(F.col(value_col).isNotNull())
            .groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("cnt")))


def quantiles_from_counts(counts: DataFrame, probs: Sequence[float], group_col: str = "column_name",
                          value_col: str = "value", count_col: str = "cnt") -> DataFrame:
    """Exact quantiles per group from (group, value, count) rows with distinct
    values, interpolated linearly at position p(n-1). Returns (group, p, value, n).

    Ranks come from the range-partitioned running totals, which never hold a
    group in one task."""
    sizes = counts.groupBy(group_col).agg(F.sum(count_col).alias("n"))
    probs = [float(p) for p in probs]
    ranked = running_totals(counts.select(group_col, value_col, F.col(count_col).alias("cnt")), [group_col],
                            [value_col], ["cnt"])
    targets = (sizes
               .select(group_col, "n", F.explode(F.array(*[F.lit(p) for p in probs])).alias("p"))
               .withColumn("pos", F.col("p") * (F.col("n") - 1))
               .withColumn("lo", F.floor("pos").cast("long"))
               .withColumn("hi", F.ceil("pos").cast("long"))
               .withColumn("frac", F.col("pos") - F.col("lo"))
               .select(group_col, "n", "p", "frac", F.explode(F.array(
                   F.struct(F.lit("lo").alias("role"), F.col("lo").alias("r")),
                   F.struct(F.lit("hi").alias("role"), F.col("hi").alias("r")))).alias("t"))
               .select(group_col, "n", "p", "frac", "t.role", "t.r"))
    cond = ((ranked[group_col] == targets[group_col])
            & (ranked["cum_cnt"] - ranked["cnt"] <= targets["r"])
            & (targets["r"] < ranked["cum_cnt"]))
    hits = (ranked.join(F.broadcast(targets), cond, "inner")
            .select(targets[group_col].alias(group_col), "n", "p", "frac", "role",
                    ranked[value_col].cast("double").alias("v")))
    picked = hits.groupBy(group_col, "n", "p", "frac").agg(
        F.max(F.when(F.col("role") == "lo", F.col("v"))).alias("v_lo"),
        F.max(F.when(F.col("role") == "hi", F.col("v"))).alias("v_hi"))
    return picked.select(group_col, "p",
                         (F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac")).alias(value_col),
                         "n")


def exact_quantiles(long_df: DataFrame, probs: Sequence[float], group_col: str = "column_name",
                    value_col: str = "value") -> DataFrame:
    """Exact quantiles per group of long (group, value) rows, nulls left out,
    repeats counted; see :func:`quantiles_from_counts`. Every value is
    counted; nothing is sampled."""
    counts = value_counts_long(long_df, group_col, value_col)
    return quantiles_from_counts(counts, probs, group_col, value_col, "cnt")


def quantile_columns(quantiles: DataFrame, probs_to_names: dict[float, str],
                     group_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Pivot the long output of :func:`exact_quantiles` into one column per
    named probability."""
    aggs = [F.max(F.when(F.abs(F.col("p") - F.lit(p)) < 1e-12, F.col(value_col))).alias(name)
            for p, name in probs_to_names.items()]
    return quantiles.groupBy(group_col).agg(*aggs)

