"""Quality, text likelihood and licences on made-up documents."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F

from riskframe.llm import language_model, quality
from riskframe.llm.jobs import piece_model, scored_quality
from riskframe.llm.language_model import Lattice, score_texts
from riskframe.llm.licences import NOTICES, find_licences
from riskframe.llm.quality import fit_quality, figures_of, text_figures


def test_quality_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = scored_quality(spark, folder).join(labels, "doc_id").filter("held_out AND quality IS NOT NULL").collect()
    assert len(rows) > 50 and sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)


def test_quality_of_odd_texts_and_one_class(spark):
    odd = text_figures(pa.array(["", None, " ", "x" * 100_000, "é😀", "a\n\nb"]))
    assert odd.shape[0] == 6 and np.isfinite(odd).all()
    docs = spark.createDataFrame([(1, "fine text", 1), (2, None, 1), (3, "x", None)], "id bigint, text string, label int")
    model = fit_quality(docs.select("id", figures_of(F.col("text")).alias("figures"), "label"))
    assert {r[0] for r in docs.select(model.score(figures_of(F.col("text")))).collect()} == {0.75}


def test_quality_learns_from_every_labelled_document(spark, monkeypatch):
    """Made-up figures: the threshold is a quantile of all good documents, and several blocks find about the same weights as one."""
    rng = np.random.default_rng(3)
    label = (np.arange(24_000) % 40 > 0).astype(int)
    x = rng.random((len(label), quality.N_FIGURES)).round(6)
    x[:, 0] += label * 0.5
    table = pa.table({"figures": pa.array(list(x), pa.list_(pa.float64())), "label": pa.array(label)})
    frame = spark.createDataFrame(table).checkpoint()
    for size in (50_000, 1_000):
        monkeypatch.setattr(quality, "BLOCK_ROWS", size)
        model = fit_quality(frame)
        assert model.fitted_on.agg(F.sum("n")).first()[0] == len(label)
        worth = x @ model.weights + model.offset
        good, bad = np.quantile(worth[label == 1], 0.01, method="lower"), np.quantile(worth[label == 0], 0.99, method="higher")
        assert math.isclose(model.threshold(0.01), 1 / (1 + math.exp(-min(good, (good + bad) / 2))), rel_tol=1e-9)
        assert abs(model.weights[1:]).max() < 0.2 * model.weights[0]
        assert math.isclose((1 / (1 + np.exp(-worth))).mean(), label.mean(), rel_tol=1e-3)


def test_lattice_sums_all_segmentations():
    counts = np.random.default_rng(0).integers(0, 50, 32_000).astype(float)
    lattice = Lattice(open(piece_model(), "rb").read(), counts)

    def total(text):
        if not text:
            return 1.0
        return sum(math.exp(lattice.pieces[text[:i]]) * total(text[i:]) for i in range(1, len(text) + 1) if text[:i] in lattice.pieces)

    for word in ("the", "nation", "a", "und", "x1"):
        assert math.isclose(lattice.log_probability(word), math.log(total("▁" + word)), rel_tol=1e-9)
    assert -1e6 < lattice.log_probability("\U0001F9EC" + "z" * 5000) < 0


def test_text_scores_do_not_depend_on_where_counts_are_kept(spark, monkeypatch):
    """With few words sent to the executors, the others come by the joins, and results stay."""
    rng = random.Random(2)
    docs = [(i, "\n".join(" ".join(rng.choice(["the", "Cat", "sat", f"w{rng.randrange(300)}"]) for _ in range(9)) for _ in range(3)) + "\nthe cat" * (i % 3)) for i in range(80)]
    docs += [(90, None), (91, ""), (92, "never seen"), docs[0]]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    run = lambda: sorted(map(tuple, score_texts(frame, frame.filter("doc_id < 60"), piece_model()).collect()))
    wide = run()
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 5)
    narrow = run()
    assert len(wide) == len(docs)
    for a, b in zip(wide, narrow, strict=True):
        assert a[:4] == b[:4] and np.allclose(a[4:], b[4:], rtol=1e-9)
    assert all(r[5] < 0 for r in wide)
    alone = score_texts(frame, frame.limit(0), piece_model()).collect()
    assert len(alone) == len(docs) and all(r.n_known == 0 and np.isfinite(r.score) for r in alone)


def test_every_word_is_scored_by_frequency_and_segmentations(spark):
    """Texts of known lines too: each word's probability mixes its share of the training words with its summed segmentations."""
    docs = [(1, "the cat sat\nThe dog"), (2, "the cat sat\nthe cat sat"), (3, "the cat sat"), (4, "the bird\nsat")]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    found = {r.doc_id: r for r in score_texts(frame, frame.filter("doc_id < 3"), piece_model()).collect()}
    times = Counter(" ".join(t for i, t in docs if i < 3).lower().split())
    processor = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    pieces = np.zeros(processor.get_piece_size())
    for word in times:
        np.add.at(pieces, processor.encode(word), 1)
    lattice = Lattice(open(piece_model(), "rb").read(), pieces)
    tokens = sum(times.values()) + 2
    share = 1 - (sum(n == 1 for n in times.values()) + 1) / (tokens + 2)
    for i, text in docs:
        words = text.lower().split()
        chances = [share * times[w] / tokens + (1 - share) * math.exp(lattice.log_probability(w)) for w in words] + [share * 2 / tokens]
        base = [(times[w] + 1) / (tokens + len(times) + 2) for w in words] + [3 / (tokens + len(times) + 2)]
        assert math.isclose(found[i].score, sum(map(math.log10, chances)), rel_tol=1e-9)
        assert math.isclose(found[i].base_score, sum(map(math.log10, base)), rel_tol=1e-9)
        assert (found[i].n_tokens, found[i].n_known) == (len(words) + 1, sum(w in times for w in words) + 1)


def test_licences(spark):
    docs = [(i, f"first line\n{notice}\nlast line", family) for i, (family, notice) in enumerate((f, n) for f, all_of in NOTICES.items() for n in all_of)]
    docs += [(100, "With permission of the mayor, the town was shown.", None), (101, None, None), (102, "", None), (103, "plain text", None)]
    found = {r.doc_id: r for r in find_licences(spark.createDataFrame(docs, "doc_id bigint, text string, licence string")).collect()}
    for i, _, family in docs:
        if family:
            assert (found[i].licence, found[i].paragraph) == (family, 1)
        else:
            assert i not in found or found[i].licence == "unknown"


def test_licence_notices_in_other_words(spark):
    """Notices without the usual words, within longer paragraphs, and of licences that have no family."""
    cases = [
        ("CC-BY-SA-4.0", "Released under CC BY-SA 4.0."), ("GPL-3.0", "Distributed under GPLv3."),
        ("Apache-2.0", "Copyright 2024 Example Authors. All rights reserved. Licensed under the Apache License, Version 2.0."),
        ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
                "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
                "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
                "is furnished to do so, subject to the following conditions:"),
        ("unknown", "Licensed under the Common Development and Distribution License, version 1.0.")]
    docs = [(i, text) for i, (_, text) in enumerate(cases)] + [(50 + i, f"The river rose in year {i} and the town moved to the hill.") for i in range(30)]
    found = {r.doc_id: r.licence for r in find_licences(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()}
    assert found == {i: family for i, (family, _) in enumerate(cases)}
