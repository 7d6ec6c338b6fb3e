"""Near-duplicate classes against all pairs."""

from __future__ import annotations

import random

import pytest

from riskframe.llm import near_duplicates as module
from riskframe.llm.components import connected_components
from riskframe.llm.near_duplicates import near_duplicates


def shingles(text, k):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def all_pairs(docs, k, percent):
    """Class of each row by comparing every pair."""
    sets = [shingles(t, k) for _, t in docs]
    names = [i for i, _ in docs]
    changed = True
    while changed:
        changed = False
        for a in range(len(docs)):
            for b in range(a):
                shared = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * shared >= percent * len(sets[a] | sets[b]) and names[a] != names[b]:
                    names[a] = names[b] = min(names[a], names[b])
                    changed = True
    return [(i, len(s), n) for (i, _), s, n in zip(docs, sets, names, strict=True)]


def cases():
    """Made-up texts with chains of small edits."""
    rng = random.Random(1)
    word = lambda: rng.choice("abcdefgh") + rng.choice("xyz") + str(rng.randrange(9))
    docs, i = [], 100
    for size in (3, 4, 5, 30, 80, 200):
        for _ in range(4):
            words = [word() for _ in range(size)]
            for _ in range(6):
                docs.append((i := i - 1, " ".join(words)))
                for _ in range(max(1, size // 25)):
                    words[rng.randrange(size)] = word()
            i += 200
    docs += [(5000, ""), (5001, None), (5002, " \n"), (5003, "One"), (5004, "one"), (5005, "two"), docs[0], (5006, "x " * 20000)]
    return docs


@pytest.mark.parametrize(("texts", "k"), [(2000, 4), (3, 2)])
def test_equals_all_pairs(spark, monkeypatch, texts, k):
    monkeypatch.setattr(module, "BLOCK_TEXTS", texts)
    docs = cases()
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id bigint, text string, component bigint").repartition(4)
    found = sorted(tuple(r) for r in near_duplicates(frame, words=k).collect())
    assert found == sorted((i, n, c, c == i) for i, n, c in all_pairs(docs, k, 80))


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (7, "a b c d e f"), (None, None)], "doc_id bigint, text string")
    found = near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [(0, 0, True), (0, 7, False), (7, 7, True)]
    assert near_duplicates(docs.limit(0)).collect() == []


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 400)]
    star = [(7, i) for i in range(1000, 3000)]
    edges = spark.createDataFrame([*path, *star, (5, 5), (None, 9)], "a bigint, b bigint").repartition(5)
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 100 for i in range(100, 401)}, 7: 7, **{i: 7 for i in range(1000, 3000)}}
