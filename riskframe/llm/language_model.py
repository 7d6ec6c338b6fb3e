"""Probability of texts under a word and subword model.

A word comes either from the words of the training texts, with its frequency
there, or from a lattice of subword pieces: every way to cut the word into
pieces of an existing vocabulary counts, with the product of the pieces'
probabilities. A forward recursion over the characters sums them all. A piece
that starts a word bears the vocabulary's word mark, so the lattice spreads a
total probability of 1 over all words. Its piece probabilities come from the
pieces of all distinct training words, with the vocabulary's own scores as the
prior. The weight between the two sources is the Good-Turing estimate of
meeting a new word: the share of words seen once.

Counts of frequent words, a bounded number, are sent to the executors; counts of
all others are joined, with the same results.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.text import NOT_SPACE, slices, word_hashes, word_limits
from riskframe.session import ensure_checkpoint_dir

MARK = "▁"
#: Largest number of frequent words whose counts are sent to every executor.
FREQUENT_WORDS = 500_000
#: What a row of partial sums holds besides the text's number and id.
COLUMNS = {"n": pa.int64(), "n_known": pa.int64(), "base": pa.float64(), "score": pa.float64(), "hash": pa.int64(), "word": pa.string()}
_LOWER = bytes(range(0x41)) + bytes(range(0x61, 0x7B)) + bytes(range(0x5B, 0x100))


@lru_cache(maxsize=2)
def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


class Lattice:
    """Piece probabilities and the forward recursion over a word's characters."""

    def __init__(self, model: bytes, counts: np.ndarray, prior: float = 1000.0):
        processor = _processor(model)
        size = processor.get_piece_size()
        scores = np.array([processor.get_score(i) for i in range(size)])
        usable = np.array([not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)) for i in range(size)])
        names = [processor.id_to_piece(i) for i in range(size)]
        usable &= np.array([MARK not in n[1:] for n in names])
        rank = np.argsort(np.argsort(-scores, kind="stable"), kind="stable") + 1.0
        weight = usable * (counts + prior / rank / np.log(size + 1.0))
        logs = np.log(np.maximum(weight, 1e-300) / weight.sum())
        self.single = {int(names[i][1:-1], 16): float(logs[i]) for i in range(size) if processor.is_byte(i)}
        self.pieces = {names[i]: float(logs[i]) for i in np.flatnonzero(usable) if not processor.is_byte(int(i))}
        self.longest = max(map(len, self.pieces), default=1)
        self.starts = {n[:i] for n in self.pieces for i in range(1, len(n) + 1)}

    def log_probability(self, word: str) -> float:
        """Natural logarithm of the summed probability of all ways to cut the word."""
        text = MARK + word
        forward = [-math.inf] * (len(text) + 1)
        forward[0] = 0.0
        for start in range(len(text)):
            here = forward[start]
            if here == -math.inf:
                continue
            for end in range(start + 1, min(len(text), start + self.longest) + 1):
                piece = text[start:end]
                if piece not in self.starts:
                    break
                log = self.pieces.get(piece)
                if log is not None:
                    self._add(forward, end, here + log)
            if text[start] not in self.pieces:
                self._add(forward, start + 1, here + sum(self.single.get(b, -20.0) for b in text[start].encode()))
        return forward[-1]

    @staticmethod
    def _add(forward: list[float], at: int, log: float) -> None:
        most, least = (forward[at], log) if forward[at] > log else (log, forward[at])
        forward[at] = most + math.log1p(math.exp(least - most))


@dataclass
class TrainingCounts:
    tokens: int  # words and text ends
    texts: int
    distinct: int  # with the text end
    once: int

    @property
    def known_share(self) -> float:
        """Weight of the training words against the lattice."""
        return 1 - (self.once + 1) / (self.tokens + 2)


def _word(data: np.ndarray, start: int, end: int) -> str:
    return data[start:end].tobytes().translate(_LOWER).decode()


def count_words(texts: DataFrame) -> DataFrame:
    """(hash, n, word) of every distinct word of the texts."""
    def run(batches):
        for batch in batches:
            for _, _, data, rows in slices(batch.column(0)):
                starts, ends, _ = word_limits(data, rows, NOT_SPACE)
                found, first, n = np.unique(word_hashes(data, starts, ends), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64)),
                                                  pa.array([_word(data, starts[i], ends[i]) for i in first], pa.string())], ["hash", "n", "word"])

    return texts.mapInArrow(run, "hash bigint, n bigint, word string").groupBy("hash").agg(F.sum("n").alias("n"), F.max("word").alias("word"))


def _by_hash(table: pa.Table) -> list[np.ndarray]:
    """The columns of a table as arrays, sorted by the first one, a hash."""
    hashes = table.column(0).to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return [hashes[order], *(c.to_numpy()[order] for c in table.columns[1:])]


def _look_up(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the hashes among the known ones, and whether they are there."""
    if not len(known):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return at, known[at] == hashes


def _least_count(counted: DataFrame, most: int) -> int:
    """The smallest n that no more than `most` rows reach."""
    held = 0
    for n, number in counted.groupBy("n").count().orderBy(F.desc("n")).limit(most + 1).collect():
        held += number
        if held > most:
            return n + 1
    return 1


def _count_pieces(shared):
    def run(batches):
        processor = _processor(shared.value)
        total = np.zeros(processor.get_piece_size(), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 5000):
                ids = processor.encode(batch.column(0).slice(start, 5000).to_pylist())
                total += np.bincount(np.concatenate([np.asarray(i, np.int64) for i in ids] or [np.zeros(0, np.int64)]), minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["piece", "n"])
    return run


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct combination of the keys, and each place's group."""
    order = np.lexsort(keys)
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    return order[new], group


def _score(frequent, counts: TrainingCounts):
    """Rows with sums over frequent words, and rows for words that have to be looked up by a join.

    A text's row has its id. Each other distinct word of the text has a row with
    its hash, its number n and the word itself.
    """
    def run(batches):
        known, times, logs = frequent.value
        bottom = math.log(counts.tokens + counts.distinct + 1)
        end = math.log(max(counts.known_share * counts.texts / max(counts.tokens, 1), 1 / (counts.tokens + 2)))
        for batch in batches:
            for row, n, data, rows in slices(batch.column(2)):
                keys, ids = batch.column(0).slice(row, n), batch.column(1).slice(row, n)
                starts, ends, limits = word_limits(data, rows, NOT_SPACE)
                text_of_word = np.repeat(np.arange(n), np.diff(limits))
                distinct, sample, word = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
                at, hit = _look_up(known, distinct)
                found = hit[word]
                place = at[word[found]]
                total = lambda values: np.bincount(text_of_word[found], values, n)
                yield _rows(keys, ids, n=np.diff(limits) + 1, n_known=total(np.ones(len(place))) + (counts.texts > 0),
                            base=total(np.log(times[place] + 1.0) - bottom) + math.log(counts.texts + 1) - bottom,
                            score=total(logs[place]) + end)

                rare = np.flatnonzero(~found)
                one, group = _groups(word[rare], text_of_word[rare])
                one, new = rare[one], np.flatnonzero(~hit)
                spelling = pa.array([_word(data, starts[i], ends[i]) for i in sample[new]], pa.string())
                yield _rows(keys.take(pa.array(text_of_word[one])), pa.nulls(len(one), ids.type), n=np.bincount(group, minlength=len(one)),
                            hash=pa.array(distinct[word[one]].view(np.int64)), word=spelling.take(pa.array(np.searchsorted(new, word[one]))))
    return run


def _rows(keys: pa.Array, ids: pa.Array, **given) -> pa.RecordBatch:
    """A batch of (row, id) and the columns in `COLUMNS`; those not given are 0, or null for hashes and words."""
    columns = []
    for name, kind in COLUMNS.items():
        values = given.get(name, pa.nulls(len(keys), kind) if name in ("hash", "word") else np.zeros(len(keys)))
        columns.append(values if isinstance(values, pa.Array) else pa.array(values.astype(kind.to_pandas_dtype())))
    return pa.RecordBatch.from_arrays([keys, ids, *columns], ["row", "id", *COLUMNS])


def score_texts(docs: DataFrame, training: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """log10 probability of every whole text of `docs`, learned from all texts of `training`.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; each
    text ends with an end token. Returns, per row of `docs`: the id, n_tokens,
    n_known (tokens that the training texts hold), train_tokens, score, and
    base_score, the log10 probability under single-word counts with one added.
    A null text is an empty one. Without training texts nothing is known and
    the lattice alone counts.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    model = Path(model_path).read_bytes()
    words = count_words(training.select(F.col(text_column).cast("string"))).checkpoint()
    texts = training.count()
    totals = words.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1)).first()
    counts = TrainingCounts((totals[0] or 0) + texts, texts, totals[1] + (texts > 0), totals[2])
    shared_model = spark.sparkContext.broadcast(model)
    pieces = np.zeros(_processor(model).get_piece_size())
    for piece, n in words.select("word").mapInArrow(_count_pieces(shared_model), "piece bigint, n bigint").groupBy("piece").agg(F.sum("n")).collect():
        pieces[piece] = n
    lattice = spark.sparkContext.broadcast(Lattice(model, pieces))

    least = _least_count(words, FREQUENT_WORDS)
    share = counts.known_share

    def weigh(batches):
        for batch in batches:
            n = batch.column(1).to_numpy()
            cut = np.array([lattice.value.log_probability(w) for w in batch.column(2).to_pylist()])
            mixed = np.logaddexp(math.log(share) + np.log(n / counts.tokens), math.log(1 - share) + cut)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(mixed)], ["hash", "n", "log"])

    frequent = spark.sparkContext.broadcast(_by_hash(
        words.filter(F.col("n") >= least).mapInArrow(weigh, "hash bigint, n bigint, log double").toArrow()))

    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    parts = source.mapInArrow(_score(frequent, counts),
                              f"row bigint, id {kind}, n bigint, n_known bigint, base double, score double, hash bigint, word string")
    # Rows without a word to look up get a key of their own, which spreads them over the join's tasks.
    parts = parts.select("*", F.col("hash").isNotNull().alias("is_word")).withColumn("hash", F.coalesce("hash", F.xxhash64("row")))
    rare = words.filter(F.col("n") < least).select("hash", F.col("n").alias("seen"), F.lit(True).alias("is_word"))

    @F.arrow_udf("double")
    def spelled(column: pa.Array) -> pa.Array:
        """Log probability of each word as a new one; null for rows without a word."""
        found = column.dictionary_encode()
        logs = [math.log(1 - share) + lattice.value.log_probability(w) for w in found.dictionary.to_pylist()]
        return pa.array(logs, pa.float64()).take(found.indices)

    seen, is_word = F.coalesce("seen", F.lit(0)), F.col("is_word")
    from_words = F.log(F.lit(share) * seen / max(counts.tokens, 1))
    most, least_of = F.greatest(from_words, "spelled"), F.least(from_words, "spelled")
    mixed = F.when(seen == 0, F.col("spelled")).otherwise(most + F.log1p(F.exp(least_of - most)))
    bottom = math.log(counts.tokens + counts.distinct + 1)
    looked_up = parts.join(rare, ["hash", "is_word"], "left").withColumn("spelled", spelled("word"))
    weighed = looked_up.select(
        "row", "id",
        F.when(is_word, 0).otherwise(F.col("n")).alias("n_tokens"),
        F.when(is_word, F.when(seen > 0, F.col("n")).otherwise(0)).otherwise(F.col("n_known")).alias("n_known"),
        F.when(is_word, F.col("n") * (F.log(seen + 1) - bottom)).otherwise(F.col("base")).alias("base"),
        F.when(is_word, F.col("n") * mixed).otherwise(F.col("score")).alias("score"))
    ten = math.log(10)
    return weighed.groupBy("row").agg(
        F.max("id").alias(id_column), F.sum("n_tokens").cast("bigint").alias("n_tokens"), F.sum("n_known").cast("bigint").alias("n_known"),
        (F.sum("base") / ten).alias("base_score"), (F.sum("score") / ten).alias("score")).select(
        id_column, "n_tokens", "n_known", F.lit(counts.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
