"""Source mixing, word search and phrases against plain calculations on small made-up corpora."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from riskframe.llm import lexical_search
from riskframe.llm.collocations import collocations
from riskframe.llm.mixing import mixed_texts, plan_mix


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up(n, seed):
    """Made-up texts of few, unevenly frequent words with odd characters and stops."""
    rng = random.Random(seed)
    words = ["the", "The", "red", "fox", "é", "a\x01", "a", "b-c", "x1", "日本", "rare", "\x00"]
    weights = [9, 3, 5, 5, 2, 1, 4, 2, 1, 2, 1, 1]
    stops = [" ", " ", " ", "  ", "\t", " ", ". ", ",", "\n", " ; "]
    text = lambda: "".join(w + rng.choice(stops) for w in rng.choices(words, weights, k=rng.choice([0, 1, 2, 5, 40, 300])))
    return [text() for _ in range(n)]


def targets_of(sizes, weights, budget):
    """Fill the sources together; each stops at twice its size."""
    targets, open_, left = {s: 0.0 for s in sizes}, set(sizes), budget
    while open_:
        unit = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if weights[s] * unit > 2 * sizes[s]}
        if not over:
            return targets | {s: weights[s] * unit for s in open_}
        targets |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        open_ -= over
    return targets


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * rng.choice([1, 3, 10, 40])), rng.choice(["a", "a", "a", "a", "b", "c", "c", None, "z"]), "x") for i in range(3000)]
    rows += [(9000, None, "a", "x"), (9001, "", "empty", "x"), (None, "w w", "b", "x"), (None, "w", "b", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, key string").repartition(5)
    weights = {"a": 1, "b": 3, "c": 2, "empty": 3, None: 1, "z": 2}
    table = spark.createDataFrame(list(weights.items()), "source string, weight int")
    plan = plan_mix(docs, table).collect()
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    targets = targets_of(sizes, weights, 1.5 * sum(sizes.values()))
    taken = Counter()
    assert len(plan) == len(rows)
    for r in plan:
        assert r.source_size == sizes[r.source] and math.isclose(r.target, targets[r.source]) and 0 <= r.copies <= 2
        taken[r.source] += r.size * r.copies
    assert all(abs(taken[s] - targets[s]) <= 20 for s in sizes)
    again = plan_mix(docs.repartition(3), table).collect()
    assert sorted(plan, key=str) == sorted(again, key=str)
    less = {r.doc_id: r.copies for r in plan_mix(docs, table, share=1.2).collect() if r.source == "a"}
    assert all(less[r.doc_id] <= r.copies for r in plan if r.source == "a" and r.doc_id in less)
    named = docs.where("doc_id is not null")
    mix = mixed_texts(named, plan_mix(named, table))
    assert mix.columns == docs.columns and abs(mix.count() - 1.5 * len(rows)) < 600


def test_mix_of_one_hash_and_of_nothing(spark):
    docs = spark.createDataFrame([(7, "a b c", "s")] * 9, "doc_id bigint, text string, source string")
    weights = spark.createDataFrame([("s", 1)], "source string, weight int")
    assert {r.copies for r in plan_mix(docs, weights).collect()} == {2}
    assert plan_mix(docs.limit(0), weights).collect() == []
    assert {r.copies for r in plan_mix(docs, weights.limit(0)).collect()} == {0}


def best_documents(docs, text, top):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t))
    terms = [(name, Counter(words(t))) for name, t in docs]
    n, length = sum(bool(c) for _, c in terms), sum(sum(c.values()) for _, c in terms)
    holders = Counter(w for _, c in terms for w in c)
    found = []
    for name, c in terms:
        m = 100 - 25 + 25 * sum(c.values()) * n // max(length, 1)
        score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m))
                    for w in words(text) if w in c)
        if score > 0:
            found.append((-score, name is None, name))
    return [(rank, name, -score) for rank, (score, _, name) in enumerate(sorted(found)[:top], 1)]


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 5)
    monkeypatch.setattr(lexical_search, "SKETCHES", 7)
    docs = [(i, t) for i, t in enumerate(made_up(150, 1))] + [(500, None), (501, ""), (None, "red fox"), (502, "red fox"), (503, "red fox")]
    items = [(i, t[:60]) for i, t in enumerate(made_up(9, 2))] + [(20, None), (21, "rare rare é"), (21, "rare rare é"), (22, "unheard")]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id bigint, text string, score int").repartition(4)
    queries = spark.createDataFrame(items, "item_id bigint, text string")
    for width in (4, 1 << 15):
        monkeypatch.setattr(lexical_search, "WIDTH", width)
        got = defaultdict(list)
        for r in lexical_search.ranked_search(frame, queries, top=6).collect():
            got[r.item_id].append((r["rank"], r.doc_id, r.score))
        for name, text in items:
            assert sorted(got[name]) == best_documents(docs, text, 6)


def test_search_without_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert lexical_search.ranked_search(docs.limit(0), queries).collect() == []
    assert lexical_search.ranked_search(docs, queries.limit(0)).collect() == []


def ranked_phrases(docs, least, top):
    f, n = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i:i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= least}
    rows = defaultdict(list)
    for (lang, p), a in frequent.items():
        holders = [b for (other, q), b in frequent.items() if other == lang and len(q) > len(p)
                   and any(q[i:i + len(p)] == p for i in range(len(q)))]
        if any(100 * b >= 80 * a for b in holders):
            continue
        cuts = [(2000000 * a // (f[lang, p[:k]] + f[lang, p[k:]]), k, f[lang, p[:k]], f[lang, p[k:]]) for k in range(1, len(p))]
        score, _, left, right = min(cuts)
        rows[lang].append((-score, -a, " ".join(p).encode(), left, right))
    return {(lang, i, p.decode(), -a, left, right, n[lang], -score)
            for lang, found in rows.items() for i, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)}


def test_phrases_equal_counting_all(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    try:
        rng = random.Random(4)
        docs = [(rng.choice(["en", "en", "en", "d e\t%", None]), t) for t in made_up(200, 3)] + [("en", None), ("en", ""), ("xx", "a b")]
        frame = spark.createDataFrame([(lang, t, 1, 2) for lang, t in docs], "lang string, text string, n int, phrase int").repartition(5)
        for least, top in ((4, 15), (30, 2000)):
            got = {tuple(r) for r in collocations(frame, least=least, top=top).collect()}
            assert got == ranked_phrases(docs, least, top)
        assert collocations(frame.limit(0)).collect() == []
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
