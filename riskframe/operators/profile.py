"""Data profiling: one long report row per column and figure.

Every profile reads the table once in long form ``(column_name, value)``
produced by ``unpivot`` (an Expand inside the same code-generated stage), so
the number of scans does not grow with the number of columns. Aggregates are
hash aggregates with map-side partial aggregation; the only tables ever
broadcast are per-column statistics (one row per profiled column).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.columns import nan_to_null
from riskframe.operators.kendall import kendall_tau_b
from riskframe.operators.ranking import (exact_quantiles, quantile_columns, row_numbers,
                                         running_totals, value_counts_long)

QUARTILES = {0.25: "q25", 0.5: "q50", 0.75: "q75"}


def _names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """A small table of the profiled column names, in order."""
    schema = T.StructType([T.StructField("column_name", T.StringType()), T.StructField("_ord", T.IntegerType())])
    return df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], schema)


def measures_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value DOUBLE) for numeric columns; NaN becomes null and
    null rows are kept, so per-column row counts equal the table's."""
    cols = list(columns)
    wide = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    return wide.unpivot([], cols, "column_name", "value")


def categories_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value STRING); values compared exactly as stored, numbers as decimal text."""
    cols = list(columns)
    wide = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    return wide.unpivot([], cols, "column_name", "value")


def _is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def _present_count(df: DataFrame, field: T.StructField):
    c = F.col(field.name)
    cond = c.isNotNull() & ~F.isnan(c) if _is_floating(field.dataType) else c.isNotNull()
    return F.count_if(cond)


def data_overview(df: DataFrame) -> DataFrame:
    """Row count and, per column, its SQL type and count of present values."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[_present_count(df, f).alias(f"_n{i}") for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                              F.lit(f.dataType.simpleString().upper()).alias("data_type"),
                              F.col(f"_n{i}").alias("non_null"),
                              F.col("_rows").alias("rows")) for i, f in enumerate(fields)])
    return counts.select(F.inline(rows))


def missing_values(df: DataFrame) -> DataFrame:
    """Per column the count of null (or NaN) values and their share of all rows."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[_present_count(df, f).alias(f"_n{i}") for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                              (F.col("_rows") - F.col(f"_n{i}")).alias("missing_count"))
                     for i, f in enumerate(fields)])
    return counts.select("_rows", F.inline(rows)).select(
        "column_name", "missing_count",
        F.try_divide(F.col("missing_count").cast("double"), F.col("_rows")).alias("missing_pct"))


def moments(long_df: DataFrame) -> DataFrame:
    """count, mean, sample std, min, max, bias-corrected skew and excess kurtosis per column."""
    v = F.col("value")
    agg = long_df.groupBy("column_name").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"), F.stddev_pop(v).alias("_sd_pop"),
        F.skewness(v).alias("_g1"), F.kurtosis(v).alias("_g2"))
    n = F.col("count").cast("double")
    skew = (F.when(F.col("count") < 3, None)
            .when(F.col("_sd_pop") == 0, F.lit(0.0))
            .otherwise(F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2)))
    kurt = (F.when(F.col("count") < 4, None)
            .when(F.col("_sd_pop") == 0, F.lit(0.0))
            .otherwise(((n + 1) * F.col("_g2") + 6) * (n - 1) / ((n - 2) * (n - 3))))
    std = F.when(F.col("count") >= 2, F.col("std"))
    return agg.select("column_name", "count", "mean", std.alias("std"), "min", "max",
                      skew.alias("skew"), kurt.alias("kurtosis"))


def quartiles(long_df: DataFrame) -> DataFrame:
    """Exact q25, q50, q75 per column, interpolated at position p(n-1)."""
    return quantile_columns(exact_quantiles(long_df, list(QUARTILES)), QUARTILES)


def summary_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Describe numeric columns: count, mean, std, min, quartiles, max, skew, kurtosis."""
    long_df = measures_long(df, columns)
    stats = moments(long_df)
    q = quartiles(long_df)
    out = _names(df, columns).join(stats, "column_name", "left").join(q, "column_name", "left")
    return out.orderBy("_ord").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "std", "min",
        "q25", "q50", "q75", "max", "skew", "kurtosis")


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, std, min, quartiles and max (no shape figures)."""
    return summary_statistics(df, columns).drop("skew", "kurtosis")


def _fences(q: DataFrame) -> DataFrame:
    iqr = F.col("q75") - F.col("q25")
    return q.select("column_name", "q25", "q50", "q75",
                    (F.col("q25") - 1.5 * iqr).alias("lower_bound"),
                    (F.col("q75") + 1.5 * iqr).alias("upper_bound"))


def _outside(long_df: DataFrame, fences: DataFrame) -> DataFrame:
    """Per column: rows, outlier count and in-fence extremes, against the
    per-column fences (a broadcast of one row per column)."""
    v, lo, hi = F.col("value"), F.col("lower_bound"), F.col("upper_bound")
    joined = long_df.join(F.broadcast(fences.select("column_name", "lower_bound", "upper_bound")),
                          "column_name", "left")
    return joined.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if((v < lo) | (v > hi)).alias("outlier_count"),
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.min(v).alias("min"), F.max(v).alias("max"))


def outlier_metrics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """1.5 IQR fences per column from exact quartiles; count of values strictly
    outside, and its share of all rows of the table."""
    long_df = measures_long(df, columns)
    fences = _fences(quartiles(long_df))
    counts = _outside(long_df, fences)
    out = _names(df, columns).join(fences, "column_name", "left").join(counts, "column_name", "left")
    return out.orderBy("_ord").select(
        "column_name", "lower_bound", "upper_bound",
        F.coalesce("outlier_count", F.lit(0)).cast("bigint").alias("outlier_count"),
        F.try_divide(F.coalesce("outlier_count", F.lit(0)).cast("double"), F.col("_rows")).alias("outlier_pct"))


def boxplot_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Box-plot figures: quartiles, whiskers at the most extreme values inside
    the fences, the count outside, and the overall range."""
    long_df = measures_long(df, columns)
    fences = _fences(quartiles(long_df))
    counts = _outside(long_df, fences)
    out = fences.join(counts, "column_name", "inner").where(F.col("q50").isNotNull())
    return out.select("column_name", F.col("q25").alias("q1"), F.col("q50").alias("median"),
                      F.col("q75").alias("q3"), "lower_whisker", "upper_whisker",
                      F.col("outlier_count").cast("bigint").alias("n_outliers"), "min", "max")


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles from mergeable sketches (``percentile_approx``):
    each reported value's rank is within n / accuracy of p n. The sketch size
    is set by ``accuracy``, not by the data, so this scales to any table."""
    long_df = measures_long(df, columns)
    probs = [float(p) for p in probs]
    agg = long_df.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.percentile_approx("value", F.array(*[F.lit(p) for p in probs]), accuracy).alias("_q"))
    return agg.where(F.col("count") > 0).select(
        "column_name", F.posexplode("_q").alias("_i", "value"), "count").select(
        "column_name", F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("p"),
        "value", "count")


def approx_outlier_metrics(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """IQR fences from approximate quartiles; counts exact for those fences."""
    long_df = measures_long(df, columns)
    q = long_df.groupBy("column_name").agg(
        F.percentile_approx("value", F.array(F.lit(0.25), F.lit(0.75)), accuracy).alias("_q"))
    q = q.select("column_name", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q75"))
    iqr = F.col("q75") - F.col("q25")
    fences = q.select("column_name", "q25", "q75", (F.col("q25") - 1.5 * iqr).alias("lower_bound"),
                      (F.col("q75") + 1.5 * iqr).alias("upper_bound"))
    counts = _outside(long_df, fences)
    out = _names(df, columns).join(fences, "column_name", "left").join(counts, "column_name", "left")
    return out.orderBy("_ord").select(
        "column_name", "q25", "q75", "lower_bound", "upper_bound",
        F.coalesce("outlier_count", F.lit(0)).cast("bigint").alias("outlier_count"),
        F.try_divide(F.coalesce("outlier_count", F.lit(0)).cast("double"), F.col("_rows")).alias("outlier_pct"))


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, count) over non-null values."""
    return value_counts_long(categories_long(df, columns)).withColumnRenamed("cnt", "count")


def categorical_metrics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cardinality, share of the top value and Shannon entropy (nats) per column."""
    vc = category_counts(df, columns)
    c = F.col("count").cast("double")
    per = vc.groupBy("column_name").agg(F.count(F.lit(1)).alias("num_categories"),
                                        F.sum("count").alias("_n"), F.max("count").alias("_top"),
                                        F.sum(c * F.ln(c)).alias("_clnc"))
    n = F.col("_n").cast("double")
    out = _names(df, columns).join(per, "column_name", "left")
    return out.orderBy("_ord").select(
        "column_name", F.coalesce("num_categories", F.lit(0)).cast("bigint").alias("num_categories"),
        (F.col("_top") / n).alias("top_category_pct"),
        (F.ln(n) - F.col("_clnc") / n).alias("entropy"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per value, its share of the column's non-null rows, and its rank
    (largest count first, ties by value). The range-partitioned ranking helper
    ranks them, so no column is ranked in one task. Shares use a per-column
    totals table (one row per column)."""
    vc = category_counts(df, columns).withColumn("_neg", -F.col("count"))
    totals = vc.groupBy("column_name").agg(F.sum("count").alias("_total"))
    ranked = row_numbers(vc, ["column_name"], ["_neg", "value"], out_col="_r")
    return (ranked.join(F.broadcast(totals.select("column_name", "_total")), "column_name")
            .select("column_name", "value", F.col("count").cast("bigint").alias("count"),
                    (F.col("count") / F.col("_total")).alias("share"), (F.col("_r") + 1).cast("int").alias("rank")))


def top_categories(df: DataFrame, columns: Sequence[str], k: int = 4) -> DataFrame:
    """The k most frequent values per column. The rank filter over a window is
    planned as a per-partition top-k before the shuffle, so each task keeps at
    most k rows per column."""
    vc = category_counts(df, columns)
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    return (vc.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("column_name", F.col("rank").cast("int").alias("rank"), "value",
                    F.col("count").cast("bigint").alias("count")))


def histogram(long_df: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width bins over each column's range; empty bins are listed, the
    maximum falls in the last bin, a constant column is one bin."""
    v = F.col("value")
    stats = (long_df.groupBy("column_name")
             .agg(F.min(v).alias("_min"), F.max(v).alias("_max"), F.count(v).alias("_n"))
             .where(F.col("_n") > 0)
             .withColumn("_w", (F.col("_max") - F.col("_min")) / bins))
    const = F.col("_max") == F.col("_min")
    binned = (long_df.where(v.isNotNull()).join(F.broadcast(stats), "column_name")
              .select("column_name", F.when(const, F.lit(0)).otherwise(
                  F.least(F.floor((v - F.col("_min")) / F.col("_w")), F.lit(bins - 1))).cast("int").alias("bin")))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("column_name", "_min", "_max", "_w", F.explode(
        F.when(const, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(bins - 1)))).alias("bin"))
    start = F.when(const, F.col("_min")).otherwise(F.col("_min") + F.col("bin") * F.col("_w"))
    end = F.when(const, F.col("_max")).otherwise(F.col("_min") + (F.col("bin") + 1) * F.col("_w"))
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", F.col("bin").cast("int").alias("bin"), start.alias("bin_start"),
                    end.alias("bin_end"), F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def kde(long_df: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid over each column's range, with
    bandwidth h = s * n^(-1/5).

    With z = (x - c) / h and t = (v - c) / h for the centre c of a box, the kernel
    of a value v at x is exp(-z^2 / 2) * exp(-t^2 / 2) * exp(z t). Boxes are h / 64
    wide, and kernels vanish in doubles beyond |z| = 39, so |z t| < 0.31 and ten
    terms of the last factor's series leave a relative error below 1e-11. Each box
    therefore keeps ten sums over its values, and the grid points read these sums
    instead of every value."""
    v, terms, width = F.col("value"), 10, 1 / 64
    stats = (long_df.groupBy("column_name")
             .agg(F.count(v).alias("_n"), F.stddev_samp(v).alias("_s"), F.min(v).alias("_min"),
                  F.max(v).alias("_max"))
             .where((F.col("_n") >= 2) & (F.col("_s") > 0))
             .withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))))
    place = (v - F.col("_min")) / F.col("_h")
    boxed = (long_df.where(v.isNotNull()).join(F.broadcast(stats), "column_name")
             .withColumn("box", F.floor(place / width)).withColumn("t", place - (F.col("box") + 0.5) * width))
    weight, sums = F.exp(-0.5 * F.col("t") * F.col("t")), []
    for k in range(terms):
        sums.append(F.sum(weight).alias(f"_{k}"))
        weight = weight * F.col("t") / (k + 1)
    boxes = boxed.groupBy("column_name", "box").agg(*sums)
    step = (F.col("_max") - F.col("_min")) / (points - 1)
    spread = (boxes.join(F.broadcast(stats), "column_name")
              .select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
              .withColumn("z", F.col("point") * step / F.col("_h") - (F.col("box") + 0.5) * width).where(F.abs("z") < 39))
    series = F.col(f"_{terms - 1}")
    for k in reversed(range(terms - 1)):
        series = series * F.col("z") + F.col(f"_{k}")
    sums = spread.groupBy("column_name", "point").agg(F.sum(F.exp(-0.5 * F.col("z") * F.col("z")) * series).alias("_k"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    return grid.join(sums, ["column_name", "point"], "left").select(
        "column_name", F.col("point").cast("int").alias("point"), (F.col("_min") + F.col("point") * step).alias("x"),
        (F.coalesce("_k", F.lit(0.0)) / norm).alias("density"))


def _pairs(columns: Sequence[str]) -> list[tuple[str, str]]:
    return [(a, b) for a in columns for b in columns]


def corr_pearson(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson matrix in long form; each pair uses rows where both are present."""
    cols = list(columns)
    wide = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    aggs = []
    for i, (a, b) in enumerate(_pairs(cols)):
        aggs += [F.regr_count(F.col(b), F.col(a)).alias(f"_n{i}"), F.regr_sxy(F.col(b), F.col(a)).alias(f"_sxy{i}"),
                 F.regr_sxx(F.col(b), F.col(a)).alias(f"_sxx{i}"), F.regr_syy(F.col(b), F.col(a)).alias(f"_syy{i}")]
    stats = wide.agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(_pairs(cols)):
        ok = (F.col(f"_n{i}") >= 2) & (F.col(f"_sxx{i}") > 0) & (F.col(f"_syy{i}") > 0)
        val = F.lit(1.0) if a == b else F.col(f"_sxy{i}") / F.sqrt(F.col(f"_sxx{i}") * F.col(f"_syy{i}"))
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.when(ok, val).alias("corr")))
    return stats.select(F.inline(F.array(*rows)))


def _rank_correlation(wide: DataFrame, a: str, b: str) -> DataFrame:
    """Spearman for one pair of distinct columns: Pearson on mid-ranks, over
    rows where both are present. Works on distinct (a, b) pairs with counts."""
    pairs = (wide.where(F.col(a).isNotNull() & F.col(b).isNotNull())
             .groupBy(a, b).agg(F.count(F.lit(1)).alias("w")))
    long_vals = (pairs.select(F.lit("a").alias("side"), F.col(a).alias("value"), "w")
                 .unionByName(pairs.select(F.lit("b").alias("side"), F.col(b).alias("value"), "w")))
    counts = long_vals.groupBy("side", "value").agg(F.sum("w").alias("cnt"))
    ranked = running_totals(counts, ["side"], ["value"], ["cnt"])
    ranks = ranked.select("side", "value", (F.col("cum_cnt") - (F.col("cnt") - 1) / 2.0).alias("rank"))
    ra = ranks.where(F.col("side") == "a").select(F.col("value").alias(a), F.col("rank").alias("ra"))
    rb = ranks.where(F.col("side") == "b").select(F.col("value").alias(b), F.col("rank").alias("rb"))
    joined = pairs.join(ra, a).join(rb, b)
    # Mid-ranks of n rows always average (n + 1) / 2. Ranks are centred before
    # they are squared, so a constant column's sum is exactly 0 at any size.
    joined = joined.crossJoin(F.broadcast(pairs.agg(F.sum("w").alias("_n"))))
    joined = joined.withColumns({r: F.col(r) - (F.col("_n") + 1) / 2.0 for r in ("ra", "rb")})
    w = F.col("w").cast("double")
    agg = joined.agg(F.sum(w).alias("n"), F.sum(w * F.col("ra") * F.col("rb")).alias("_ab"),
                     F.sum(w * F.col("ra") * F.col("ra")).alias("_aa"),
                     F.sum(w * F.col("rb") * F.col("rb")).alias("_bb"))
    sab, saa, sbb = F.col("_ab"), F.col("_aa"), F.col("_bb")
    ok = (F.col("n") >= 2) & (saa > 0) & (sbb > 0)
    return agg.select(F.when(ok, F.least(F.greatest(sab / F.sqrt(saa * sbb), F.lit(-1.0)), F.lit(1.0)))
                      .alias("corr"))


def corr_spearman(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Spearman matrix in long form; ties share their mean rank."""
    cols = list(columns)
    wide = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    diag = corr_pearson(df, cols).where(F.col("col_a") == F.col("col_b"))
    parts = [diag]
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            r = _rank_correlation(wide, a, b)
            parts.append(r.select(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), "corr"))
            parts.append(r.select(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), "corr"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _long_report(df: DataFrame, section: str, id_col: str, metrics: Sequence[str]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return df.select(F.lit(section).alias("section"), F.col(id_col).alias("column_name"), F.inline(rows))


def eda_report(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """One long table (section, column_name, metric, value) of the profile:
    overview, missing values, summary statistics and outliers of the numeric
    columns, category metrics, and the Pearson correlation of the first two
    numeric columns. Quartiles are computed once for summary and outliers."""
    overview = data_overview(df)
    missing = missing_values(df)
    long_df = measures_long(df, numeric)
    stats = moments(long_df)
    q = quartiles(long_df)
    fences = _fences(q)
    outside = _outside(long_df, fences)
    summary = _names(df, numeric).join(stats, "column_name", "left").join(q, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min", "q25", "q50", "q75",
        "max", "skew", "kurtosis")
    outliers = fences.join(outside, "column_name", "right").select(
        "column_name", "lower_bound", "upper_bound", "outlier_count",
        (F.col("outlier_count") / F.col("_rows")).alias("outlier_pct"))
    parts = [
        _long_report(overview, "overview", "column_name", ["non_null"]),
        overview.agg(F.max("rows").alias("rows"), F.count(F.lit(1)).alias("columns")).select(
            F.lit("*").alias("column_name"), "rows", "columns").transform(
            lambda t: _long_report(t, "overview", "column_name", ["rows", "columns"])),
        _long_report(missing, "missing", "column_name", ["missing_count", "missing_pct"]),
        _long_report(summary, "summary", "column_name",
                     ["count", "mean", "std", "min", "q25", "q50", "q75", "max", "skew", "kurtosis"]),
        _long_report(outliers, "outliers", "column_name",
                     ["lower_bound", "upper_bound", "outlier_count", "outlier_pct"]),
        _long_report(categorical_metrics(df, categorical), "categories", "column_name",
                     ["num_categories", "top_category_pct", "entropy"]),
    ]
    if len(numeric) >= 2:
        a, b = numeric[0], numeric[1]
        pair = corr_pearson(df, [a, b]).where((F.col("col_a") == a) & (F.col("col_b") == b))
        parts.append(pair.select(F.lit("correlation").alias("section"), F.lit(f"{a},{b}").alias("column_name"),
                                 F.lit("pearson").alias("metric"), F.col("corr").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def corr_kendall(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Kendall tau-b matrix in long form; each pair uses rows where both are
    present. Off-diagonal cells come from the exact distributed tau-b."""
    cols = list(columns)
    wide = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    parts = [corr_pearson(df, cols).where(F.col("col_a") == F.col("col_b"))]
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            tau = kendall_tau_b(wide, a, b).select(F.col("tau_b").alias("corr"))
            parts.append(tau.select(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), "corr"))
            parts.append(tau.select(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), "corr"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
