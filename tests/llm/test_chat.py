"""Chat formatting: exact read-back, branches by score, odd trees."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskframe.llm.chat import format_trees, linear_trees, read_loss, read_turns

SCHEMA = "tree bigint, node bigint, parent bigint, role string, text string, score double"


def read(formatted):
    turns, loss = read_turns(F.col("formatted")), read_loss(F.col("formatted"), F.col("loss"))
    return formatted.select("*", turns.alias("turns"), loss.alias("learned")).collect()


def test_texts_with_marks_come_back(spark):
    """Made-up turns full of the template's own control strings."""
    texts = ["<|end|>", r"<\|start|>", r"<\\\|x", "<", "|end|>", r"a <| b <\| c", "", None, "é\n😀<|message|>", "<" * 5, r"ends in <\\"]
    turns = [(c, i, "assistant" if i % 2 else "us<|er", t) for c in (1, 2) for i, t in enumerate(texts)]
    rows = read(format_trees(linear_trees(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string").repartition(3))))
    assert [r.tree for r in sorted(rows)] == [1, 2]
    for r in rows:
        assert [(t.role, t.text) for t in r.turns] == [(role, t or "") for c, _, role, t in turns if c == 1]
        assert r.learned == "".join(t or "" for t in texts[1::2]) and r.n_turns == len(texts)


def test_best_branches(spark):
    nodes = [(1, 1, None, "user", "root", 1.0), (1, 2, 1, "assistant", "good", 0.9), (1, 3, 1, "assistant", "bad", 0.1),
             (1, 4, 2, "user", "more", None), (1, 5, 2, "user", "best", 1.0), (2, 1, 99, "user", "parent is missing", 0.0),
             (3, 1, 2, "user", "cycle", 1.0), (3, 2, 1, "user", "cycle", 1.0), (3, 3, 2, "user", "into the cycle", 1.0), (None, 1, None, "user", "x", 1.0)]
    rows = read(format_trees(spark.createDataFrame(nodes, SCHEMA), best=2))
    assert sorted((r.tree, r["rank"], [t.text for t in r.turns]) for r in rows) == [
        (1, 1, ["root", "good", "best"]), (1, 2, ["root", "good", "more"]), (2, 1, ["parent is missing"])]
    assert format_trees(spark.createDataFrame([], SCHEMA)).collect() == []
