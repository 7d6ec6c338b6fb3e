"""Nearest neighbours and repeated passages against brute force."""

from __future__ import annotations

import math
import random

import numpy as np

from riskframe.llm.neighbours import cells_by_distance, exact_cosine, nearest_neighbours
from riskframe.llm.repeated_passages import bands_for, repeated_passages

VECTORS = "vec_id bigint, embedding array<float>, score string"


def test_cells_come_in_order():
    rng = np.random.default_rng(1)
    a, b = rng.random(7), rng.random(5)
    order = list(cells_by_distance(a, b))
    sums = [a[i] + b[j] for i, j in order]
    assert sorted(set(order)) == [(i, j) for i in range(7) for j in range(5)] and len(order) == 35 and sums == sorted(sums)


def test_recall_order_and_ties(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 16)).astype(np.float32)
    x[1000:1400] = x[50]  # one vector held by many rows
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    rows += [(5000, None, ""), (5050, [0.0] * 16, ""), (5100, [float("nan")] * 16, ""), (5150, [None] * 16, ""), (None, x[0].tolist(), "")]
    found = {}
    for r in nearest_neighbours(spark.createDataFrame(rows, VECTORS)).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(found) == list(range(0, 3000, 50))
    wide, hits = x.astype(np.float64), 0
    for q, got in found.items():
        scores = exact_cosine(wide[q], wide)
        best = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:5]
        got.sort()
        assert [g[0] for g in got] == [1, 2, 3, 4, 5] and all(math.isclose(g[2], scores[g[1]], rel_tol=1e-12) for g in got)
        hits += len({g[1] for g in got} & set(best))
    assert hits >= 0.9 * 5 * len(found)
    assert [g[1] for g in found[50]] == [1000, 1001, 1002, 1003, 1004]


def test_few_rows_and_empty_table(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [1.0, 1.0], "")], VECTORS)
    assert [tuple(r)[:3] for r in nearest_neighbours(few).collect()] == [(0, 1, 1)]
    assert nearest_neighbours(few.limit(0)).collect() == []
    rng = np.random.default_rng(3)
    for n in (4, 5, 6, 7):
        rows = spark.createDataFrame([(i, rng.normal(size=4).tolist(), "") for i in range(n)], VECTORS)
        found = [r.vec_id for r in nearest_neighbours(rows).collect()]
        assert set(found) <= set(range(1, n)) and len(found) == min(5, n - 1)


def test_repeated_passages(spark):
    """Made-up documents: exact, slightly changed, several-line and short repeats, and clean ones."""
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice("abcdefgh") + str(rng.randrange(500)) for _ in range(n))
    long, near, lines, short = text(60), text(80).split(), [text(20) for _ in range(3)], text(9)
    changed = " ".join([*near[:40], "changed", *near[41:]])
    docs = [(1, f"{text(70)}\n{long}"), (2, f"{long.upper()}\n{text(30)}"), (3, " ".join(near)), (4, f"{text(12)}\n\n{changed}"),
            (5, "\n".join([text(5), *lines, text(55)])), (6, "\n\n".join([*lines, text(8)])), (7, f"{short}\n{text(60)}"), (8, f"{text(60)}\n{short}"),
            (9, f"{text(90)}\n{text(90)}"), (10, None), (11, ""), (2, f"{long.upper()}\n{text(30)}"), (None, long)]
    docs[11] = docs[1]
    found = repeated_passages(spark.createDataFrame([(*d, 0) for d in docs], "doc_id bigint, text string, line int")).collect()
    assert sorted(map(tuple, found)) == [
        (1, 1, 1, 60, 1, True, 70, 130), (2, 0, 0, 60, 1, False, 0, 60), (3, 0, 0, 80, 3, True, 0, 80), (4, 2, 2, 80, 3, False, 12, 92),
        (5, 1, 3, 60, 5, True, 5, 65), (6, 0, 4, 60, 5, False, 0, 60)]
    assert repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
    assert 1 - (1 - 0.8 ** 3) ** bands_for(0.8, 0.999) >= 0.999


def test_short_lines_with_one_word_added(spark):
    """Lines of 4 and 5, and of 5 and 6 shingles share 80 % of them or more."""
    for n in (8, 9):
        line = " ".join(f"w{i}" for i in range(n))
        docs = spark.createDataFrame([(1, line), (2, f"{line} more"), (3, "other words")], "doc_id bigint, text string")
        assert sorted(map(tuple, repeated_passages(docs, least_words=n).select("doc_id", "n_words", "first_doc_id").collect())) == [(1, n, 1), (2, n + 1, 1)]


def test_equal_runs_of_words_within_different_lines(spark):
    """Made-up documents: every window that another document holds is found, wherever lines break."""
    rng = random.Random(5)
    text = lambda n: [rng.choice("abcdefgh") + str(rng.randrange(500)) for _ in range(n)]
    shared = [text(n) for n in (50, 49, 81, 300)]
    docs = []
    for i in range(40):
        words = text(rng.randrange(90))
        for part in rng.sample(shared, rng.randrange(3)):
            cut = rng.choice([0, 0, 10])
            words += part[cut:] + text(rng.randrange(1, 90))
        docs.append((i, "".join(w + rng.choice([" "] * 60 + ["\n"]) for w in words)))
    holders = {}
    for i, t in docs:
        words = t.split()
        for a in range(len(words) - 49):
            holders.setdefault(tuple(words[a:a + 50]), set()).add(i)
    expected = {(i, w) for i, t in docs for words in [t.split()] for a in range(len(words) - 49)
                if len(holders[tuple(words[a:a + 50])]) > 1 for w in range(a, a + 50)}
    found = repeated_passages(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert len(expected) > 1000 and {(r.doc_id, w) for r in found for w in range(r.first_word, r.end_word)} == expected
    for r in found:
        line_of = [n for n, line in enumerate(dict(docs)[r.doc_id].split("\n")) for _ in line.split()]
        assert (r.first_line, r.last_line, r.n_words) == (line_of[r.first_word], line_of[r.end_word - 1], r.end_word - r.first_word)
