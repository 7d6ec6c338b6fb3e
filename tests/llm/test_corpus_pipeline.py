"""Stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline

#: Columns named like the ones that the stages make for themselves.
CLASHING = ["text_key", "clean_text", "contaminated", "spans", "new_text", "doc", "is_changed", "kept_id", "a.b"]


def made_up_documents(spark, texts):
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], "doc_id bigint, text string, n_chars int")
    return docs.select("*", *[F.lit(name).alias(name) for name in CLASHING])


def unharmed(docs, left):
    return left.columns == docs.columns and all(r[name] == name for r in left.collect() for name in CLASHING)


def test_quality_stage_drops_junk(spark, tmp_path):
    """Made-up sentences against made-up junk, in turn."""
    rng = random.Random(1)
    good = lambda: " ".join(rng.choice("the old river runs past green hills and small towns every day".split()) for _ in range(60)) + "."
    junk = lambda: "!!! $$$ " * rng.randrange(20, 60)
    docs = made_up_documents(spark, [junk() if i % 2 else good() for i in range(80)])
    docs.select("doc_id", F.expr("int(doc_id % 2 = 0)").alias("quality")).filter("doc_id < 60").write.parquet(f"{tmp_path}/labels.parquet")
    left = corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path))
    assert {r.doc_id for r in left.collect()} == set(range(0, 80, 2)) and unharmed(docs, left)


def test_one_of_near_duplicates_stays(spark, tmp_path):
    words = [f"w{i}" for i in range(100)]
    docs = made_up_documents(spark, [" ".join(words), " ".join([*words, "more"]), "something else", None, "", " ".join(words)])
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in left.collect()) == [0, 2, 3, 4] and unharmed(docs, left)


def test_personal_data_is_replaced(spark, tmp_path):
    """Made-up addresses."""
    docs = made_up_documents(spark, ["é write to ann@host.example or 10.0.0.1 now", "nothing here", None, ""])
    left = corpus_pipeline.redact_personal_data(spark, docs, str(tmp_path))
    rows = {r.doc_id: r for r in left.collect()}
    assert [rows[i].text for i in range(4)] == ["é write to <email> or <ip> now", "nothing here", None, ""]
    assert rows[0].n_chars == len(rows[0].text) and rows[1].n_chars == 12 and unharmed(docs, left)


def test_long_benchmark_passages_are_cut_from_documents_that_stay(spark, tmp_path):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    item = words("q", 55)
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [f"{words('a', 700)} {item} {words('b', 700)}", f"{words('c', 90)} {item}", words("d", 40), None]
    docs = made_up_documents(spark, texts)
    assert unharmed(docs, corpus_pipeline.drop_contaminated_documents(spark, docs, str(tmp_path)))
    left = {r.doc_id: r for r in corpus_pipeline.drop_contaminated_documents(spark, docs, str(tmp_path)).collect()}
    assert sorted(left) == [0, 2, 3] and left[2].text == texts[2] and left[3].text is None
    assert left[0].text.split() == f"{words('a', 700)} {words('b', 700)}".split() and left[0].n_chars == len(left[0].text)
