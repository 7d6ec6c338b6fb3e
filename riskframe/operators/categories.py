"""One spelling per category: a dictionary of stored values, and its use on a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.skew import hot_keys, salted_left_join, split_rows_setting

_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
_GAP = r"[\p{IsWhite_Space}_]+"


def spelling(value: Column) -> Column:
    """The value without white space at its ends; null when nothing is left."""
    return F.nullif(F.regexp_replace(value, _EDGE_SPACE, ""), F.lit(""))


def category_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, category, rows) for every stored value of the text columns.

    Spellings are one category when they are equal in lower case and with every
    run of white space and underscores read as one underscore. The category's
    name is the spelling that most rows hold; ties go to the first in
    code-point order. Text that is only white space belongs to the null category.

    Rows are first counted per combination of all columns, so the shuffle holds
    combinations, not five values of every row.
    """
    combined = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))
    stored = (combined.select(each.alias("v"), "rows").where("v.value IS NOT NULL")
              .groupBy("v.column", "v.value").agg(F.sum("rows").alias("rows"))
              .withColumn("spelling", spelling(F.col("value")))
              .withColumn("folded", F.regexp_replace(F.lower("spelling"), _GAP, "_")))
    spellings = stored.groupBy("column", "folded", "spelling").agg(F.sum("rows").alias("held"))
    names = spellings.groupBy("column", "folded").agg(
        F.min_by("spelling", F.struct(-F.col("held"), F.col("spelling"))).alias("category"))
    return stored.join(names, ["column", "folded"], "left").select("column", "value", "category", "rows")


def apply_dictionary(df: DataFrame, dictionary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace every stored value by its category; values that the dictionary lacks stay.

    One join per column, without a broadcast hint: odd values may be many, so
    Spark decides by the measured size. Frequent values are split over tasks.
    """
    out = df
    split = split_rows_setting(df.sparkSession)
    for name in columns:
        own = dictionary.where(F.col("column") == name).withColumnRenamed("value", name)
        hot = hot_keys(own, name, "rows", split)
        renamed = own.select(name, F.coalesce("category", F.lit("")).alias("_category"))
        out = (salted_left_join(out, renamed, name, hot)
               .withColumn(name, F.when(F.col("_category").isNull(), F.col(name)).otherwise(F.nullif("_category", F.lit(""))))
               .drop("_category"))
    return out.select(*df.columns)
