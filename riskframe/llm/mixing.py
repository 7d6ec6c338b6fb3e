"""Mix the sources of a corpus to target weights, by thresholds on a hash of each document.

A document is taken when its hash lies below its source's threshold, so a larger
budget takes the same documents and more, and no source is ever sorted. A
histogram of words by source and leading hash bits shows the bucket in which the
budget runs out; only that bucket's documents are counted again by further bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.skew import hot_keys, salted_left_join, split_rows_setting
from riskframe.session import ensure_checkpoint_dir

#: Hash bits in all, and those that one histogram resolves.
HASH_BITS, STEP_BITS = 60, 12


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def share_budget(sources: DataFrame, budget: float, most: int) -> DataFrame:
    """Add ``target``: the budget shared by ``weight``, where no source gets more than ``most`` times its ``size``.

    What a source cannot take is shared again among the others until all fit;
    each round is one sum over the sources. Null and negative weights count as 0."""
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    room = (most * F.col("size")).cast("double")
    level, full = 0.0, -1
    while True:
        is_full = weight * level > room
        capped = F.sum(F.when(is_full, room).otherwise(0.0))
        row = sources.agg(capped.alias("taken"), F.sum(F.when(~is_full, weight).otherwise(0.0)).alias("weights"),
                          F.count_if(is_full).alias("full")).first()
        if row["full"] == full or not row["weights"]:
            return sources.withColumn("target", F.least(weight * level, room))
        full, level = row["full"], (budget - row["taken"]) / row["weights"]


def _thresholds(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source, the hash below which documents add up to ``rest`` words, as near as whole documents allow.

    Each round adds up words by the next `STEP_BITS` bits of the hash and keeps the
    documents of the bucket in which the words run out, until that is one hash a source."""
    left = sources.select("key", "rest")
    for shift in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        rows = rows.withColumn("bucket", F.shiftright("hash", shift))
        buckets = rows.groupBy("key", "bucket").agg(
            F.sum("size").alias("size"), F.min("hash").alias("first"), F.max("hash").alias("last")).join(left, "key")
        before = F.sum("size").over(Window.partitionBy("key").orderBy("bucket")) - F.col("size")
        cut = (buckets.withColumn("rest", F.col("rest") - before).where(F.col("rest") >= 0)
               .groupBy("key").agg(F.max_by(F.struct("bucket", "first", "last", "size", "rest"), "bucket").alias("b"))
               .select("key", "b.*").checkpoint())
        if cut.where(F.col("first") != F.col("last")).isEmpty():
            break
        left = cut.select("key", "rest")
        rows = rows.join(cut.select("key", "bucket"), ["key", "bucket"]).checkpoint()
    return cut.select("key", (F.col("first") + (2 * F.col("rest") >= F.col("size")).cast("int")).alias("threshold"))


def plan_mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: int = 2, id_column: str = "doc_id",
             text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How often a mix takes each document.

    ``weights`` has the columns source and weight, one row per source; a source
    that it lacks is left out. The mix holds ``share`` times all words of ``docs``,
    shared among the sources by weight, and no source or document more than
    ``most`` times. Returns, per row of ``docs``: the id, source, size (its
    words), source_size, target (words wanted from its source) and copies. Every
    document of a source is taken target / source_size times, rounded down;
    those with the smallest hashes once more, until the target is met as nearly
    as whole documents allow.

    The hash is that of the id, or of the text where the id is null, so reruns
    agree and equal rows are taken alike. Null sources are a source of their
    own; null and empty texts have size 0.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    key = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(""))
    hashed = F.xxhash64(F.col(id_column), F.when(F.col(id_column).isNull(), F.col(text_column)))
    rows = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), key(source_column).alias("key"),
                       word_count(F.col(text_column)).alias("size"),
                       F.shiftrightunsigned(hashed, 64 - HASH_BITS).alias("hash")).checkpoint()
    sources = rows.groupBy("key").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"))
    sources = sources.join(weights.select(key("source").alias("key"), "weight"), "key", "left").checkpoint()
    total = sources.agg(F.sum("size")).first()[0] or 0
    passes = F.coalesce(F.floor(F.col("target") / F.when(F.col("size") > 0, F.col("size"))), F.lit(0))
    sources = share_budget(sources, share * total, most).withColumn("passes", passes).withColumn(
        "rest", F.col("target") - F.col("passes") * F.col("size"))
    sources = sources.join(_thresholds(rows.select("key", "hash", "size"), sources), "key", "left").checkpoint()
    hot = hot_keys(sources, "key", "rows", split_rows_setting(docs.sparkSession))
    per_source = sources.select("key", F.col("size").alias("source_size"), "target", "passes", "threshold")
    copies = F.col("passes") + (F.col("hash") < F.col("threshold")).cast("int")
    return salted_left_join(rows, per_source, "key", hot).select(
        F.col("id").alias(id_column), F.col("source").alias(source_column), "size", "source_size", "target",
        F.least(F.coalesce(copies, F.lit(0)), F.lit(most)).cast("int").alias("copies"))


def mixed_texts(docs: DataFrame, plan: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The mix itself: each row of ``docs``, whose ids must be unique, as often as ``plan`` takes it."""
    taken = plan.where(F.col("copies") > 0).select(
        F.col(id_column).alias("_taken_id"), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy"))
    return docs.join(taken, docs[id_column].eqNullSafe(taken["_taken_id"])).select(*[docs[c] for c in docs.columns])
