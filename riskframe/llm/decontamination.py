"""Benchmark decontamination with a suffix automaton of the benchmark's words.

The automaton of all items recognises every run of words that occurs in some
item. Documents are streamed through it word by word while it tracks the
longest match that ends at each word. Only stretches whose neighbouring words
all stand side by side in some item are walked; array operations find them.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.text import ALPHANUMERIC, slices, word_hashes, word_limits

#: Benchmark words in one automaton. A larger benchmark takes one pass over the documents for each such part.
PART_WORDS = 100_000


class WordAutomaton:
    """Suffix automaton of several word sequences, with the items whose windows each state holds."""

    def __init__(self, items: Iterable[tuple[str, np.ndarray]], window: int):
        items = [(name, words) for name, words in items if len(words)]
        self.window = window
        self.vocabulary = np.unique(np.concatenate([words for _, words in items] or [np.zeros(0, np.uint64)]))
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(name, np.searchsorted(self.vocabulary, words).tolist()) for name, words in items]
        pairs = set()
        for _, codes in coded:
            state = 0
            for code in codes:
                state = self._append(state, code)
            pairs.update(a * len(self.vocabulary) + b for a, b in zip(codes, codes[1:], strict=False))
        self.pairs = np.array(sorted(pairs), np.int64)
        self.shortest = min([window, *(len(codes) for _, codes in coded)])
        self._name_states(coded)

    def _new(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.link) - 1

    def _split(self, state: int, code: int) -> int:
        """The state reached from `state` by `code`, cut off from longer matches if need be."""
        target = self.next[state][code]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(code) == target:
            self.next[state][code] = copy
            state = self.link[state]
        return copy

    def _append(self, last: int, code: int) -> int:
        if code in self.next[last]:
            return self._split(last, code)
        new = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, code)
        return new

    def _name_states(self, coded: list[tuple[str, list[int]]]) -> None:
        """For each state: items that hold its full windows, and whole short items that end its matches."""
        self.holders: list[set[str]] = [set() for _ in self.link]
        self.short: list[list[tuple[int, str]]] = [[] for _ in self.link]
        for name, codes in coded:
            state = 0
            for length, code in enumerate(codes, 1):
                state = self.next[state][code]
                if length >= self.window:
                    self.holders[self.cut(state)].add(name)
            if len(codes) < self.window:
                self.short[state].append((len(codes), name))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.short[state] = self.short[state] + self.short[self.link[state]]

    def cut(self, state: int) -> int:
        """The state of the last `window` words of a match."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def walk(self, codes: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges [start, end) of all windows in the sequence, and the items they belong to."""
        found, items, state, matched = [], set(), 0, 0
        for i, code in enumerate(codes, 1):
            while state and code not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if code in self.next[state]:
                state = self.next[state][code]
                matched += 1
            if matched >= self.window:
                found.append((i - self.window, i))
                items |= self.holders[self.cut(state)]
            for length, name in self.short[state]:
                if length <= matched:
                    found.append((i - length, i))
                    items.add(name)
        return found, items

    def stretches(self, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Codes of the words (-1: in no item) and the limits of stretches long enough to hold a window."""
        if not len(self.vocabulary) or not len(words):
            return words, np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        codes = np.where(self.vocabulary[at] == words, at, -1)
        both = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0))
        pair = codes[both] * len(self.vocabulary) + codes[both + 1]
        joined = np.zeros(len(words) + 1, bool)  # joined[i]: word i goes on from word i - 1
        if len(self.pairs):
            where = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            joined[both[self.pairs[where] == pair] + 1] = True
        joined[rows] = False
        starts = np.flatnonzero(~joined[:-1] & (codes >= 0))
        breaks = np.flatnonzero(~joined)
        ends = breaks[np.searchsorted(breaks, starts, "right")] if len(starts) else starts
        long = ends - starts >= self.shortest
        return codes, starts[long], ends[long]


def benchmark_parts(benchmark: DataFrame, id_column: str, text_column: str, window: int) -> Iterable[WordAutomaton]:
    """Automata of the benchmark's items, each of about `PART_WORDS` words; at least one."""
    part, size, made = [], 0, False
    for name, text in benchmark.select(F.col(id_column).cast("string"), F.col(text_column)).toLocalIterator():
        column = pa.array([text or ""])
        for _, _, data, rows in slices(column):
            starts, ends, _ = word_limits(data, rows, ALPHANUMERIC)
            part.append((name or "", word_hashes(data, starts, ends)))
            size += len(starts)
        if size >= PART_WORDS:
            yield WordAutomaton(part, window)
            part, size, made = [], 0, True
    if part or not made:
        yield WordAutomaton(part, window)


def _united(ranges: list[list[int]]) -> list[list[int]]:
    """Sorted ranges without overlaps."""
    out: list[list[int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _scan(shared, last: bool, longest: int, percent: int):
    """One pass: add this part's windows to those of earlier parts; the last pass also measures and cuts."""
    def run(batches):
        automaton = shared.value
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            earlier = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            for row, n, data, rows in slices(texts):
                starts, ends, counts = word_limits(data, rows, ALPHANUMERIC)
                codes, first, stop = automaton.stretches(word_hashes(data, starts, ends), counts)
                ranges = [list(map(list, x)) if x else [] for x in earlier[0][row:row + n]]
                items = [set(x or ()) for x in earlier[1][row:row + n]]
                owner = np.searchsorted(counts, first, "right") - 1
                for i, a, b in zip(owner.tolist(), first.tolist(), stop.tolist(), strict=True):
                    found, names = automaton.walk(codes[a:b].tolist())
                    ranges[i] += [[a - int(counts[i]) + x, a - int(counts[i]) + y] for x, y in found]
                    items[i] |= names
                ranges = [_united(x) if x else x for x in ranges]
                columns = [ids.slice(row, n)]
                if not last:
                    columns += [texts.slice(row, n)]
                columns += [pa.array(ranges, pa.list_(pa.list_(pa.int64()))),
                            pa.array([sorted(x) for x in items], pa.list_(pa.string()))]
                if last:
                    sizes = np.diff(counts)
                    hits = [sum(b - a for a, b in x) for x in ranges]
                    clean = [None] * n
                    for i, x in enumerate(ranges):
                        if x and (max(b - a for a, b in x) >= longest or 100 * hits[i] >= percent * sizes[i]):
                            at = [0, *(int(y) for a, b in x for y in (starts[counts[i] + a] - rows[i], ends[counts[i] + b - 1] - rows[i])),
                                  int(rows[i + 1] - rows[i])]
                            text = data[rows[i]:rows[i + 1]].tobytes()
                            clean[i] = b"".join(text[a:b] for a, b in zip(at[::2], at[1::2], strict=True)).decode()
                    columns += [pa.array(sizes, pa.int64()), pa.array(hits, pa.int64()), pa.array(clean, pa.string())]
                names = ["id", *([] if last else ["text"]), "ranges", "items", *(["n_words", "n_hit", "clean_text"] if last else [])]
                yield pa.RecordBatch.from_arrays(columns, names)
    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, longest: int = 50, percent: int = 5,
                       id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
                       item_text_column: str = "text") -> DataFrame:
    """Benchmark passages in every document.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with
    A-Z lower-cased. A window is `window` consecutive words of an item, or a
    whole shorter item. Returns, per row of `docs`: the id, ranges (word ranges
    [start, end) that windows cover, without overlaps), items (ids of items
    whose windows occur, as sorted strings), n_words, n_hit (words covered),
    contaminated (n_hit is at least `percent` % of the words, and not 0) and
    clean_text: the text without the covered ranges if one of them has
    `longest` words or the document is contaminated, else null. Null and empty
    texts have no words. Repeated rows and items stay or count once.

    The benchmark is read in parts of `PART_WORDS` words; each part's automaton
    goes to the executors and takes one pass over the documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    marks = "ranges array<array<bigint>>, items array<string>"
    found = texts.select("*", F.lit(None).cast("array<array<bigint>>").alias("ranges"),
                         F.lit(None).cast("array<string>").alias("items"))
    parts = iter(benchmark_parts(benchmark, item_column, item_text_column, window))
    part = next(parts)
    while part is not None:
        following = next(parts, None)
        last = following is None
        schema = f"id {kind}, {marks}, n_words bigint, n_hit bigint, clean_text string" if last else f"id {kind}, text string, {marks}"
        found = found.mapInArrow(_scan(spark.sparkContext.broadcast(part), last, longest, percent), schema)
        part = following
    contaminated = (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))
    return found.withColumn("contaminated", contaminated).withColumnRenamed("id", id_column)
