"""Passages that several documents share: near-equal paragraphs, and equal runs of words within them.

A paragraph is a line. Equal ones are found by their hash. Near ones meet in a
band of MinHash values; as many bands are used as the wanted recall takes. What
meets forms clusters, and the shingle sets of a cluster are compared exactly.
Linked paragraphs form classes. A class that two documents hold is repeated.
So is every run of enough words that two documents hold word for word, wherever
it stands in their lines. What overlaps or adjoins in a document makes up one
passage.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components
from riskframe.llm.near_duplicates import BLOCK_SHINGLES, BLOCK_TEXTS, link_labels
from riskframe.llm.text import NOT_SPACE, mix, shingle_hashes, slices, word_hashes, word_limits
from riskframe.llm.word_runs import repeated_windows
from riskframe.session import ensure_checkpoint_dir, stored

BAND_ROWS = 3
NOT_BREAK = np.ones(256, bool)
NOT_BREAK[0x0A] = False


def bands_for(similarity: float, recall: float, rows: int = BAND_ROWS) -> int:
    """The fewest bands in which a pair of that similarity meets with probability `recall`."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))


class Lines:
    """The lines with words of a slice of texts: owner, number, first word in the text, limits, words and shingles."""

    def __init__(self, n: int, data: np.ndarray, rows: np.ndarray, words: int):
        first, last, per_text = word_limits(data, rows, NOT_BREAK)
        starts, ends, words_before = word_limits(data, rows, NOT_SPACE)
        limits = np.append(np.searchsorted(starts, first), len(starts))
        full = np.diff(limits) > 0
        owner = np.repeat(np.arange(n), np.diff(per_text))
        self.starts, self.ends, self.owner = first[full], last[full], owner[full]
        limits = np.append(limits[:-1][full], len(starts))
        self.n_words = np.diff(limits)
        self.first_word = limits[:-1] - words_before[self.owner]
        self.shingles, self.limits = shingle_hashes(word_hashes(data, starts, ends), limits, words)
        breaks = np.flatnonzero(data == 0x0A)
        self.number = np.searchsorted(breaks, self.starts) - np.searchsorted(breaks, rows[self.owner])
        self.sizes = np.diff(self.limits)
        sums = np.add.reduceat(mix(self.shingles), self.limits[:-1]) if len(self.owner) else np.zeros(0, np.uint64)
        self.names = (mix(sums + self.sizes.astype(np.uint64)) >> np.uint64(1)).astype(np.int64)


def _describe(words: int):
    def run(batches):
        for batch in batches:
            for row, n, data, rows in slices(batch.column(1)):
                lines = Lines(n, data, rows, words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n).take(pa.array(lines.owner)), batch.column(2).slice(row, n).take(pa.array(lines.owner)),
                     *(pa.array(x.astype(np.int32)) for x in (lines.number, lines.first_word, lines.n_words, lines.sizes)), pa.array(lines.names)],
                    ["id", "text_key", "line", "first_word", "n_words", "n_shingles", "name"])
    return run


def _bands(words: int, least: int, bands: int):
    factors = mix(np.arange(1, bands * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches):
        for batch in batches:
            for _, n, data, rows in slices(batch.column(0)):
                lines = Lines(n, data, rows, words)
                _, one = np.unique(lines.names, return_index=True)
                one = one[lines.sizes[one] >= least]
                if not len(one):
                    continue
                names = pa.array(lines.names[one])
                for band in range(bands):
                    key = np.full(len(one), band + 1, np.uint64)
                    for factor in factors[band * BAND_ROWS:(band + 1) * BAND_ROWS]:
                        key = mix(key ^ np.minimum.reduceat(lines.shingles * factor, lines.limits[:-1])[one])
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), names], ["key", "name"])
    return run


def _line_texts(words: int, least: int):
    def run(batches):
        for batch in batches:
            for row, n, data, rows in slices(batch.column(1)):
                lines = Lines(n, data, rows, words)
                long = np.flatnonzero(lines.sizes >= least)
                texts = [data[a:b].tobytes().decode() for a, b in zip(lines.starts[long], lines.ends[long], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, n).take(pa.array(lines.owner[long])),
                                                  pa.array(lines.names[long]), pa.array(texts, pa.string())], ["id", "name", "text"])
    return run


def _compare(words: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        found = {}
        for chunk in table["text"].chunks:
            for _, n, data, rows in slices(chunk):
                lines = Lines(n, data, rows, words)
                for name, a, b in zip(lines.names.tolist(), lines.limits[:-1], lines.limits[1:], strict=True):
                    if name not in found:
                        found[name] = np.unique(lines.shingles[a:b])
        names = np.array(sorted(found), np.int64)
        labels = link_labels([found[n] for n in names.tolist()], percent) if len(names) else names
        linked = labels != np.arange(len(labels))
        return pa.table({"a": names[labels[linked]], "b": names[linked]})
    return run


def repeated_passages(docs: DataFrame, least_words: int = 50, words: int = 5, percent: int = 80, recall: float = 0.999,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for every passage of at least `least_words` words that other documents hold too.

    Two lines are linked if the sets of their `words`-word shingles (lower-cased
    A-Z, split at ASCII white space) have 100 * shared >= percent * united. Runs
    of `least_words` words or more that are equal count wherever they stand.
    Returns the id, first_line and last_line (from 0, both included), n_words,
    first_doc_id (the smallest id of the documents that hold one of its lines
    or runs), kept (first_doc_id is its own id; the other occurrences can go),
    and first_word and end_word: the exact range of words in the text, from 0,
    the end not included. The first and last line may hold other words too.
    Lines without words are passed over. Null and empty texts hold no passages.
    Repeated rows count once; a null id repeats nothing and is not reported.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = (docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).filter("id IS NOT NULL AND text IS NOT NULL"))
    kind = texts.schema["id"].dataType.simpleString()
    lines = texts.select("id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        _describe(words), f"id {kind}, text_key bigint, line int, first_word int, n_words int, n_shingles int, name bigint")
    # The smallest n for which sets of n and n + 1 shingles can be linked; smaller ones are only if they are equal.
    least = -(-percent // (100 - percent)) if percent < 100 else 2 ** 31 - 1
    holders = stored(lines.groupBy("name").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.max("n_shingles").alias("n_shingles")), "lines")

    keys = texts.select("text").mapInArrow(_bands(words, least, bands_for(percent / 100, recall)), "key bigint, name bigint")
    least_name = F.min("name").over(Window.partitionBy("key"))
    meetings = keys.select(least_name.alias("a"), F.col("name").alias("b")).filter("a <> b")
    clusters = connected_components(meetings.distinct())
    members = holders.join(clusters, F.col("name") == F.col("node")).select("name", "low", "n_shingles", "component").checkpoint()
    blocks = members.groupBy("component").agg(F.greatest(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_TEXTS)).cast("int").alias("blocks"))
    tasks = (members.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("name"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("name", F.col("low").alias("id"), "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    links = (texts.mapInArrow(_line_texts(words, least), f"id {kind}, name bigint, text string").join(tasks, ["name", "id"])
             .select("component", "i", "j", "text").groupBy("component", "i", "j").applyInArrow(_compare(words, percent), "a bigint, b bigint"))
    classes = connected_components(links)

    linked = holders.join(classes, F.col("name") == F.col("node"), "left").withColumn("class", F.coalesce("component", "name"))
    repeated = linked.groupBy("class").agg(F.min("low").alias("first_doc_id"), F.max("high").alias("last")).filter("first_doc_id < last")
    held = lines.join(linked.select("name", "class").join(repeated, "class").select("name", "first_doc_id"), "name").select(
        "id", "text_key", "first_word", (F.col("first_word") + F.col("n_words")).alias("end_word"),
        F.col("line").alias("first_line"), F.col("line").alias("last_line"), "first_doc_id")
    keyed = texts.withColumn("text_key", F.xxhash64("text"))
    order = Window.partitionBy("id", "text_key").orderBy("first_word", "end_word")
    reached = F.max("end_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (held.union(repeated_windows(keyed.select("id", "text_key", "text"), least_words))
            .withColumn("new", F.coalesce(F.col("first_word") > reached, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy("id", "text_key", "run")
            .agg(F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line"), F.min("first_word").alias("first_word"),
                 F.max("end_word").alias("end_word"), F.min("first_doc_id").alias("first_doc_id"))
            .withColumn("n_words", F.col("end_word") - F.col("first_word")).filter(F.col("n_words") >= least_words)
            .select(F.col("id").alias(id_column), "first_line", "last_line", "n_words", "first_doc_id",
                    (F.col("first_doc_id") == F.col("id")).alias("kept"), "first_word", "end_word"))
