"""One spelling per category, on made-up values."""

from __future__ import annotations

from riskframe.operators.categories import apply_dictionary, category_dictionary


def test_most_frequent_spelling_wins_and_a_second_run_changes_nothing(spark):
    values = ["Web Shop", "web_shop", "WEB  _shop", " web_shop\n", "b", "B", " ", "", None, "café", "cafe"]
    rows = [(i, v, "x" if i % 2 else "X ") for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "id int, kind string, code string")
    dictionary = category_dictionary(table, ["kind", "code"])
    first = apply_dictionary(table, dictionary, ["kind", "code"])
    got = [r.kind for r in first.orderBy("id").collect()]
    assert got == ["web_shop"] * 4 + ["B", "B", None, None, None, "café", "cafe"]
    assert {r.code for r in first.collect()} == {"X"}
    again = apply_dictionary(first, category_dictionary(first, ["kind", "code"]), ["kind", "code"])
    assert sorted(map(str, again.collect())) == sorted(map(str, first.collect()))
    entries = {(r.column, r.value): (r.category, r.rows) for r in dictionary.collect()}
    assert entries["kind", " web_shop\n"] == ("web_shop", 1) and entries["code", "X "] == ("X", 6)


def test_frequent_values_are_split_over_tasks(spark):
    table = spark.range(500).selectExpr("id", "if(id % 3 = 0, 'a', 'A') AS kind")
    spark.conf.set("riskframe.skew.splitRows", "50")
    try:
        found = apply_dictionary(table, category_dictionary(table, ["kind"]), ["kind"]).collect()
    finally:
        spark.conf.unset("riskframe.skew.splitRows")
    assert sorted(r.id for r in found) == list(range(500)) and {r.kind for r in found} == {"A"}
