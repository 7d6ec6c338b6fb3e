"""Ranked word search over a corpus with hashed sketches of each document.

A document's sketch holds, for each of `WIDTH` hash places, the largest weight
that any of its words has there. No document can score more for a query than its
sketch promises, since other words can only raise a place. All promises for a
block of queries are one matrix product; documents are then scored exactly from
the largest promise down, until no promise reaches the best scores found.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.text import ALPHANUMERIC, slices, word_hashes, word_limits

#: Places of a sketch. Only those that some query of the block looks up are kept.
WIDTH = 1 << 15
#: A block of queries ends with the query that brings it to so many queries or words; each block takes one search.
BLOCK_QUERIES, BLOCK_WORDS = 256, 20_000
#: Documents whose sketches are held at once.
SKETCHES = 256


@dataclass
class Queries:
    """Words of a block of queries: distinct `terms`, and per query the places of its words among them and their numbers."""
    ids: list
    terms: np.ndarray
    words: list[tuple[np.ndarray, np.ndarray]]
    weights: np.ndarray | None = None
    documents: int = 0
    length: int = 0

    @classmethod
    def of(cls, rows: list[tuple[object, np.ndarray]]) -> Queries:
        terms = np.unique(np.concatenate([words for _, words in rows] or [np.zeros(0, np.uint64)]))
        counted = [np.unique(words, return_counts=True) for _, words in rows]
        return cls([name for name, _ in rows], terms, [(np.searchsorted(terms, w), n) for w, n in counted])

    def weigh(self, documents: int, length: int, holders: dict[int, int]) -> None:
        """Set each term's weight from the number of documents that hold it."""
        self.documents, self.length = documents, length
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(t, 0) + 1)))
                                 for t in range(len(self.terms))], np.int64)


def query_blocks(queries: DataFrame, id_column: str, text_column: str) -> Iterator[Queries]:
    rows, size = [], 0
    for name, text in queries.select(id_column, F.col(text_column).cast("string")).distinct().orderBy(id_column, text_column).toLocalIterator():
        for _, _, data, limits in slices(pa.array([text or ""])):
            starts, ends, _ = word_limits(data, limits, ALPHANUMERIC)
            rows.append((name, word_hashes(data, starts, ends)))
            size += len(starts)
        if len(rows) >= BLOCK_QUERIES or size >= BLOCK_WORDS:
            yield Queries.of(rows)
            rows, size = [], 0
    if rows:
        yield Queries.of(rows)


def _documents(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, word hashes, limits of the rows among them) of consecutive slices."""
    for row, _, data, rows in slices(texts):
        starts, ends, counts = word_limits(data, rows, ALPHANUMERIC)
        yield row, word_hashes(data, starts, ends), counts


def _statistics(shared):
    """Per task: documents with words (term -1), their words (term -2), and the documents that hold each term."""
    def run(batches):
        terms = shared.value.terms
        documents, length, holders = 0, 0, np.zeros(len(terms), np.int64)
        for batch in batches:
            for _, words, counts in _documents(batch.column(0)):
                documents += int(np.count_nonzero(np.diff(counts)))
                length += len(words)
                at = np.searchsorted(terms, words)
                held = np.flatnonzero(terms[np.minimum(at, len(terms) - 1)] == words) if len(terms) else np.zeros(0, np.int64)
                owner = np.searchsorted(counts, held, "right") - 1
                holders += np.bincount(np.unique(owner * len(terms) + at[held]) % max(len(terms), 1), minlength=len(terms))
        used = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array([-1, -2, *used.tolist()], pa.int64()),
                                          pa.array([documents, length, *holders[used].tolist()], pa.int64())], ["term", "n"])
    return run


class _Best:
    """The `top` best documents of one query: higher scores first, then smaller ids, null last."""

    def __init__(self, top: int):
        self.top, self.heap = top, []

    @property
    def least(self) -> int:
        return self.heap[0].score if len(self.heap) == self.top else 1

    def add(self, score: int, name) -> None:
        heapq.heappush(self.heap, _Hit(score, name))
        if len(self.heap) > self.top:
            heapq.heappop(self.heap)


class _Hit:
    __slots__ = ("score", "name")

    def __init__(self, score: int, name):
        self.score, self.name = score, name

    def __lt__(self, other: _Hit) -> bool:
        """Whether this hit ranks behind the other."""
        if self.score != other.score or self.name == other.name:
            return self.score < other.score
        return self.name is None or (other.name is not None and self.name > other.name)


def _search(shared, top: int, kind: pa.DataType, width: int):
    def run(batches):
        queries: Queries = shared.value
        places = np.unique(queries.terms % width)
        column = np.full(width, -1)
        column[places] = np.arange(len(places))
        lookup = np.zeros((len(places), len(queries.ids)))
        for q, (terms, number) in enumerate(queries.words):
            np.add.at(lookup[:, q], column[queries.terms[terms] % width], queries.weights[terms] * number)
        best = [_Best(top) for _ in queries.ids]
        for batch in batches:
            for row, words, counts in _documents(batch.column(1)):
                names = batch.column(0).slice(row, len(counts) - 1)
                for a in range(0, len(counts) - 1, SKETCHES):
                    limits = counts[a:a + SKETCHES + 1]
                    _search_some(queries, column, lookup, words[limits[0]:limits[-1]], limits - limits[0],
                                 names.slice(a, SKETCHES).to_pylist(), best)
        hits = [(q, hit.name, hit.score) for q, found in enumerate(best) for hit in found.heap]
        yield pa.RecordBatch.from_arrays([pa.array([h[0] for h in hits], pa.int64()), pa.array([h[1] for h in hits], kind),
                                          pa.array([h[2] for h in hits], pa.int64())], ["query", "id", "score"])
    return run


def _search_some(queries: Queries, column, lookup, words, limits, names, best) -> None:
    """Sketch some documents, and score those exactly whose sketch promises enough."""
    owner = np.repeat(np.arange(len(names)), np.diff(limits))
    place = column[words % len(column)]
    asked = place >= 0
    owner, words, place = owner[asked], words[asked], place[asked]
    order = np.lexsort((words, owner))
    owner, words, place = owner[order], words[order], place[order]
    if not len(words):
        return
    first = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])]))
    number = np.diff(np.append(first, len(words)))
    owner, words, place = owner[first], words[first], place[first]
    size = 75 + 25 * np.diff(limits) * queries.documents // max(queries.length, 1)
    impact = 1_000_000_000 * number // (1000 * number + 12 * size[owner])
    sketch = np.zeros((len(names), len(lookup)))
    np.maximum.at(sketch, (owner, place), impact)
    promised = sketch @ lookup  # whole numbers below 2**53, so exact in doubles
    rows = np.searchsorted(owner, np.arange(len(names) + 1))
    least = np.array([b.least for b in best])
    for q in np.flatnonzero((promised >= least).any(axis=0)).tolist():
        terms, times = queries.words[q]
        wanted, weights = queries.terms[terms], queries.weights[terms] * times
        for d in np.argsort(-promised[:, q], kind="stable").tolist():
            if promised[d, q] < best[q].least:
                break
            held = words[rows[d]:rows[d + 1]]
            at = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
            score = int(((held[at] == wanted) * weights * impact[rows[d]:rows[d + 1]][at]).sum()) if len(held) else 0
            if score >= best[q].least:
                best[q].add(score, names[d])


def ranked_search(docs: DataFrame, queries: DataFrame, top: int = 20, id_column: str = "doc_id", text_column: str = "text",
                  query_column: str = "item_id", query_text_column: str = "text") -> DataFrame:
    """The ``top`` best documents for each query, by the BM25 weights of its words in whole numbers.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z
    lower-cased. A word in df of N documents weighs
    w = floor(1000 * ln((2N + 2) / (2df + 1))); a document where it stands tf
    times gets w * (10^9 tf div (1000 tf + 12m)) for it, where
    m = 75 + 25 * length * N div (all words). Words that a query repeats count
    again. Returns the query's id, rank (from 1), the document's id and score,
    which is above 0; equal scores rank by document id, null last.

    Null and empty texts match nothing and count in no figure. Repeated rows of
    ``docs`` are documents of their own; repeated rows of ``queries`` count once,
    and queries that share an id but not a text are ranked each for itself.
    Other columns are ignored.

    The queries go to the executors in blocks, each with two passes over the
    documents: one for the figures of its words, one for the search.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    arrow_kind = spark.createDataFrame([], f"id {kind}").toArrow().schema.field("id").type
    found = []
    for block in query_blocks(queries, query_column, query_text_column):
        figures = texts.select("text").mapInArrow(_statistics(spark.sparkContext.broadcast(block)), "term bigint, n bigint")
        held = {r["term"]: r["n"] for r in figures.groupBy("term").agg(F.sum("n").alias("n")).collect()}
        block.weigh(held.pop(-1, 0), held.pop(-2, 0), held)
        hits = texts.mapInArrow(_search(spark.sparkContext.broadcast(block), top, arrow_kind, WIDTH), f"query bigint, id {kind}, score bigint")
        names = spark.createDataFrame(list(enumerate(block.ids)), f"query bigint, name {queries.schema[query_column].dataType.simpleString()}")
        found.append(_ranked(hits, top).join(F.broadcast(names), "query"))
    if not found:
        found = [spark.createDataFrame([], f"query bigint, rank int, id {kind}, score bigint, name {queries.schema[query_column].dataType.simpleString()}")]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result.select(F.col("name").alias(query_column), "rank", F.col("id").alias(id_column), "score")


def _ranked(hits: DataFrame, top: int) -> DataFrame:
    """The best of all tasks' hits: first within parts of each query's hits, then of what those leave."""
    best = [F.col("score").desc(), F.col("id").asc_nulls_last()]
    part = Window.partitionBy("query", F.pmod(F.xxhash64("id"), F.lit(64))).orderBy(*best)
    some = hits.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*best))).where(F.col("rank") <= top)
