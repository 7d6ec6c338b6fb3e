"""Frequent phrases whose words belong together, from sorted streams of phrase counts.

Each word starts one window of up to `LONGEST` words. Sorted, the windows are a
count stream in prefix order: all windows that begin with a phrase stand side by
side, so one reading counts every phrase of every length. The frequent phrases
are then merge-joined with themselves by their beginnings (prefix order) and by
their endings (suffix order), which gives the counts of both parts of each cut.
"""

from __future__ import annotations

import bisect

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.text import slices, word_limits
from riskframe.session import ensure_checkpoint_dir

#: Words in the longest phrase.
LONGEST = 4
#: Windows that are gathered before equal ones are added up.
GATHERED = 1_000_000
#: One window in so many helps to find the limits of like ranges; it has no part in any count.
SAMPLED = 1000

BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
IN_WORD = ~BREAKS
IN_WORD[[0x20, 0x09]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def _slice_windows(data: np.ndarray, rows: np.ndarray, every: int) -> tuple[pa.Array, np.ndarray]:
    """The windows that start at each word, or at each of every so many, with the row of each. A tab follows each word."""
    starts, ends, counts = word_limits(data, rows, IN_WORD)
    n = len(starts)
    breaks = np.cumsum(BREAKS[data])
    goes_on = np.zeros(n + LONGEST, bool)
    goes_on[:max(n - 1, 0)] = breaks[ends[:-1] - 1] == breaks[starts[1:]]
    limits = counts[1:-1]
    goes_on[limits[limits > 0] - 1] = False
    size, open_ = np.ones(n, np.int64), np.ones(n, bool)
    for k in range(LONGEST - 1):
        open_ &= goes_on[k:n + k]
        size += open_
    at = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    words = np.full(at[-1], 0x09, np.uint8)
    letters = np.ones(at[-1], bool)
    letters[at[1:] - 1] = False
    words[letters] = LOWER[data[IN_WORD[data]]]
    first = np.arange(0, n, every)
    lengths = at[first + size[first]] - at[first]
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    chars = words[np.repeat(at[first] - offsets[:-1], lengths) + np.arange(offsets[-1])]
    windows = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(chars))
    return windows, np.searchsorted(counts, first, "right") - 1


def _gathered(batches, every: int):
    """Windows of all texts, the language before them, about `GATHERED` at a time."""
    parts, gathered = [], 0
    for batch in batches:
        for row, n, data, rows in slices(batch.column(1)):
            windows, owner = _slice_windows(data, rows, every)
            if len(windows):
                lang = batch.column(0).slice(row, n).cast(pa.large_string()).take(pa.array(owner))
                parts.append(pc.binary_join_element_wise(lang, windows, pa.scalar("\t", pa.large_string())))
                gathered += len(windows)
            if gathered >= GATHERED:
                yield pa.concat_arrays(parts)
                parts, gathered = [], 0
    if parts:
        yield pa.concat_arrays(parts)


def _some_windows(batches):
    for windows in _gathered(batches, SAMPLED):
        yield pa.RecordBatch.from_arrays([windows.cast(pa.string())], ["window"])


def _counted_windows(limits: list[str]):
    """Sorted distinct windows with their numbers, and the range between the limits to which each belongs."""
    def run(batches):
        for windows in _gathered(batches, 1):
            runs = pc.run_end_encode(windows.take(pc.array_sort_indices(windows)), run_end_type=pa.int64())
            values, ends = runs.values.cast(pa.string()), runs.run_ends.to_numpy()
            cuts = [bisect.bisect_left(range(len(values)), limit, key=lambda i: values[i].as_py()) for limit in limits]
            part = np.repeat(np.arange(len(limits) + 1, dtype=np.int32), np.diff([0, *cuts, len(values)]))
            yield pa.RecordBatch.from_arrays([values, pa.array(np.diff(ends, prepend=0)), pa.array(part)], ["window", "n", "part"])
    return run


def _sorted_windows(texts: DataFrame) -> DataFrame:
    """All windows in order, in one range of them per partition.

    Spark deals some of the windows into ranges of like size first; the limits of these ranges then hold for all."""
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    some = texts.mapInArrow(_some_windows, "window string").repartitionByRange(parts, "window")
    lowest = some.groupBy(F.spark_partition_id()).agg(F.min("window").alias("window")).collect()
    limits = sorted(r["window"] for r in lowest)[1:]
    counted = texts.mapInArrow(_counted_windows(limits), "window string, n bigint, part int")
    return counted.repartitionById(len(limits) + 1, "part").select("window", "n").sortWithinPartitions("window")


def _phrase_counts(least: int):
    """Read sorted windows and count the phrases that they begin with.

    Windows with the same beginning stand side by side. A run of them inside a
    batch is complete and is left out below `least`; a run at either edge may go
    on in the next batch or partition, so its part always stays."""
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            split = pc.split_pattern(batch.column(0), "\t")
            codes = split.values.dictionary_encode().indices.to_numpy()
            offsets = split.offsets.to_numpy().astype(np.int64)
            depth = np.diff(offsets) - 1
            number = batch.column(1).to_numpy()
            same, langs, phrases, sums = np.ones(batch.num_rows - 1, bool), [], [], []
            for k in range(1, LONGEST + 2):
                level = np.where(depth >= k, codes[np.minimum(offsets[:-1] + k - 1, len(codes) - 1)], -1)
                same &= level[1:] == level[:-1]
                first = np.flatnonzero(np.concatenate([[True], ~same]))
                total = np.add.reduceat(number, first)
                keep = total >= least
                keep[[0, -1]] = True
                keep &= depth[first] >= k
                for words in split.take(pa.array(first[keep])).to_pylist():
                    langs.append(words[0])
                    phrases.append(" ".join(words[1:k]))
                sums.append(total[keep])
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(phrases, pa.string()),
                                              pa.array(np.concatenate(sums), pa.int64())], ["lang", "phrase", "n"])
    return run


def phrase_counts(docs: DataFrame, least: int = 30, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Phrases of up to `LONGEST` words with at least ``least`` occurrences in a language: lang, phrase, n.

    The row with an empty phrase counts all words of its language."""
    lang = F.url_encode(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")))
    texts = docs.select(lang.alias("lang"), F.col(text_column).cast("string").alias("text"))
    counted = _sorted_windows(texts).mapInArrow(_phrase_counts(least), "lang string, phrase string, n bigint")
    total = counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return total.withColumn("lang", F.url_decode("lang"))


def _part(words: str, start, size):
    return F.array_join(F.slice(words, start, size), " ")


def collocations(docs: DataFrame, least: int = 30, share: int = 80, top: int = 2000, text_column: str = "text",
                 lang_column: str = "lang") -> DataFrame:
    """The phrases of two to four words in each language whose words most belong together.

    Texts are lower-cased (A-Z), cut into pieces at punctuation and line breaks,
    and pieces into words at spaces and tabs. A phrase with a occurrences, cut in
    two parts with l and r occurrences, scores 2000000 * a / (l + r), rounded
    down; its lowest-scoring cut counts, the first of equal ones. A phrase is
    left out if a longer frequent phrase holds it and has at least ``share`` % of
    its occurrences. Returns the ``top`` phrases of each language: lang, rank,
    phrase, a, l, r, n (all words of the language) and score.

    Null and empty texts have no words; a null language is ``und``. Repeated rows
    count as often as they stand there. Other columns of ``docs`` are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = phrase_counts(docs, least, text_column, lang_column).checkpoint()
    words = counts.where(F.col("phrase") != "").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    phrases = words.where(F.size("words") >= 2)

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part("words", F.lit(1), F.col("k")).alias("left"),
                       _part("words", F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")).hint("merge")
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")).hint("merge")
    cuts = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
    wide = "decimal(38,0)"
    score = F.expr(f"CAST(a AS {wide}) * 2000000 div (CAST(l AS {wide}) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spans = [(at, size) for size in range(2, LONGEST) for at in range(1, LONGEST - size + 2)]
    inner = F.array(*[F.when(F.size("words") >= max(at + size - 1, size + 1), _part("words", F.lit(at), F.lit(size))) for at, size in spans])
    longer = phrases.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "a").where(F.col("phrase").isNotNull())
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer")).hint("merge")
    part_of = F.expr(f"CAST(longer AS {wide}) * 100 >= CAST(a AS {wide}) * {int(share)}")
    kept = scored.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(part_of, F.lit(False))).select("lang", "phrase", "a", "cut.*")

    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()]
    spread = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    kept = kept.withColumn("rank", F.row_number().over(spread)).where(F.col("rank") <= top)
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    sizes = counts.where(F.col("phrase") == "").select("lang", "n")
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
