"""Contamination against a plain search for every window in every document."""

from __future__ import annotations

import random
import re

from riskframe.llm import decontamination
from riskframe.llm.decontamination import find_contamination


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def searched(text, items, window):
    words, hit, names = words_of(text), set(), set()
    for name, item in items:
        item = words_of(item)
        size = min(window, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                names.add(str(name))
    return len(words), len(hit), sorted(names)


def cases():
    """Made-up documents over few words, so that partial and overlapping matches are common."""
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["a", "B", "c", "dé", "e1"]) for _ in range(n))
    items = [(i, text(rng.choice([0, 1, 3, 5, 6, 9, 30]))) for i in range(12)] + [(12, None), (3, "a a a a a b"), (13, "x y")]
    items = [(i, t) for i, t in items if t is None or len(words_of(t)) != 1] + [(14, "solo")]
    docs = [(i, text(rng.choice([0, 4, 20, 200])) + rng.choice(["", " solo", ", x, Y."])) for i in range(60)]
    docs += [(100, None), (101, ""), (5, docs[5][1]), (102, "x"), (103, "y")]
    docs += [(104 + i, f"q q {t} q") for i, (_, t) in enumerate(items) if t]
    return docs, items


def check(spark, docs, items):
    frame = spark.createDataFrame([(i, t, "made up") for i, t in docs], "doc_id bigint, text string, items string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = find_contamination(frame, benchmark, window=5, longest=8, percent=20).collect()
    assert len(rows) == len(docs)
    texts = dict(docs)
    for r in rows:
        n_words, n_hit, names = searched(texts[r.doc_id], items, 5)
        assert (r.n_words, r.n_hit, r["items"]) == (n_words, n_hit, names)
        assert r.contaminated == (n_hit > 0 and 5 * n_hit >= n_words)
        if r.contaminated:
            covered = {i for a, b in r.ranges for i in range(a, b)}
            left = [w for i, w in enumerate(words_of(texts[r.doc_id])) if i not in covered]
            assert len(words_of(r.clean_text)) <= len(left) and "".join(words_of(r.clean_text)) == "".join(left)


def test_equals_plain_search(spark):
    check(spark, *cases())


def test_benchmark_in_several_parts(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PART_WORDS", 20)
    check(spark, *cases())


def test_empty_tables(spark):
    check(spark, [], [(1, "a b c d e")])
    check(spark, [(1, "a b c d e")], [])
