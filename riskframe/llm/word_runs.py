"""Runs of words that several documents hold word for word, wherever they begin.

Every window of `size` words chooses an anchor: of the runs of half that length
in it, the one with the smallest hash. Equal windows choose equal anchors, so
only windows whose anchor several documents hold can be repeated; there are few
anchors, and no repeated window is missed. The windows that are left are
compared by a hash of all their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.text import NOT_SPACE, run_hashes, slices, word_hashes, word_limits
from riskframe.session import stored

_LOW = np.uint64(0xFFFFFFFF)


def least_of_neighbours(x: np.ndarray, n: int) -> np.ndarray:
    """The minimum of every n consecutive values."""
    width = 1
    while 2 * width <= n:
        x, width = np.minimum(x[:-width], x[width:]), 2 * width
    return np.minimum(x[:len(x) - (n - width)], x[n - width:])


class Windows:
    """All windows of `size` words of a slice of texts: owner and first word, among all words and within the text."""

    def __init__(self, data: np.ndarray, rows: np.ndarray, size: int):
        self.starts, ends, counts = word_limits(data, rows, NOT_SPACE)
        self.words, self.size = word_hashes(data, self.starts, ends), size
        n = np.maximum(np.diff(counts) - size + 1, 0)
        self.limits = np.concatenate([[0], np.cumsum(n)])
        self.owner = np.repeat(np.arange(len(n)), n)
        self.place = np.arange(self.limits[-1]) - self.limits[self.owner]
        self.at = self.place + counts[self.owner]

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the anchors, and the first and last of the neighbouring windows that choose each."""
        if not len(self.at):
            return np.zeros(0, np.uint64), self.at, self.at
        half = (self.size + 1) // 2
        parts = run_hashes(self.words, half)
        ranked = (parts & ~_LOW) | np.arange(len(parts), dtype=np.uint64)
        chosen = (least_of_neighbours(ranked, self.size - half + 1)[self.at] & _LOW).astype(np.int64)
        new = np.flatnonzero((np.diff(chosen) != 0) | (np.diff(self.owner) != 0)) + 1
        first = np.concatenate([[0], new])
        return parts[chosen[first]], first, np.append(new, len(chosen)) - 1

    def within(self, owner: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The windows in any of the stretches from window `first` to `last` of text `owner`."""
        marks = np.zeros(len(self.at) + 1, np.int64)
        np.add.at(marks, self.limits[owner] + first, 1)
        np.subtract.at(marks, self.limits[owner] + last + 1, 1)
        return np.flatnonzero(np.cumsum(marks[:-1]))


def _anchors(size: int):
    def run(batches):
        for batch in batches:
            for row, n, data, rows in slices(batch.column(2)):
                windows = Windows(data, rows, size)
                anchors, first, last = windows.anchors()
                owner = pa.array(windows.owner[first])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n).take(owner), batch.column(1).slice(row, n).take(owner), pa.array(anchors.view(np.int64)),
                     *(pa.array(windows.place[x].astype(np.int32)) for x in (first, last))], ["id", "text_key", "anchor", "first", "last"])
    return run


def _windows(size: int):
    def run(batches):
        for batch in batches:
            for row, n, data, rows in slices(batch.column(2)):
                windows = Windows(data, rows, size)
                stretches = batch.column(3).slice(row, n)
                first, last = (x.to_numpy() for x in stretches.flatten().flatten())
                kept = windows.within(np.repeat(np.arange(n), stretches.value_lengths().to_numpy()), first, last)
                owner, at = windows.owner[kept], windows.at[kept]
                breaks = np.flatnonzero(data == 0x0A)
                line = lambda word: np.searchsorted(breaks, windows.starts[word]) - np.searchsorted(breaks, rows[owner])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n).take(pa.array(owner)), batch.column(1).slice(row, n).take(pa.array(owner)),
                     *(pa.array(x.astype(np.int32)) for x in (windows.place[kept], line(at), line(at + size - 1))),
                     pa.array(run_hashes(windows.words, size)[at].view(np.int64))], ["id", "text_key", "first_word", "first_line", "last_line", "name"])
    return run


def repeated_windows(texts: DataFrame, size: int) -> DataFrame:
    """Every window of `size` words that texts of several ids hold, in each of the texts (id, text_key, text).

    Returns the id, text_key, first_word, end_word (words of the text from 0,
    the end not included), first_line, last_line and first_doc_id (the smallest
    id that holds the window).
    """
    key = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.select("id", "text_key").schema)
    several = lambda rows, name: rows.groupBy(name).agg(F.min("id").alias("first_doc_id"), F.max("id").alias("high")).filter("first_doc_id < high").drop("high")
    anchors = texts.mapInArrow(_anchors(size), f"{key}, anchor bigint, first int, last int")
    stretches = (anchors.join(several(anchors, "anchor").select("anchor"), "anchor").groupBy("id", "text_key")
                 .agg(F.collect_list(F.struct("first", "last")).alias("stretches")))
    windows = stored(texts.join(stretches, ["id", "text_key"]).select("id", "text_key", "text", "stretches").mapInArrow(
        _windows(size), f"{key}, first_word int, first_line int, last_line int, name bigint"), "word-runs")
    return windows.join(several(windows, "name"), "name").select(
        "id", "text_key", "first_word", (F.col("first_word") + size).alias("end_word"), "first_line", "last_line", "first_doc_id")
