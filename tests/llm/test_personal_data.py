"""Personal data against plain regular expressions, and discovery by context."""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from riskframe.llm.personal_data import best_spans, find_personal_data, fixed_forms, luhn, redact, redacted


def expected(text):
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    found = [("email", *m.span()) for m in re.finditer(email, text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


@pytest.mark.parametrize("seed", range(5))
def test_fixed_forms_equal_plain_expressions(seed):
    """Made-up texts over the characters that matter."""
    rng = random.Random(seed)
    for _ in range(4000):
        text = "".join(rng.choice(["1", "0", "25", "4111111111111111", "a", ".", "@", "-", " ", "+", "(", "é", "x.y@b.c"]) for _ in range(rng.randrange(25)))
        assert fixed_forms(text) == expected(text), text


def test_very_long_texts():
    for text in ("1" * 200_000, "a" * 200_000 + "@", "1." * 100_000, "@" * 100_000):
        fixed_forms(text)


def test_context_finds_identifiers_of_no_fixed_form(spark):
    """Made-up addresses: those without a dot have no fixed form, but stand where addresses stand."""
    docs = [(i, f"text {i} please write to user{i}@host{i}.example soon") for i in range(40)]
    docs += [(100, "é please write to user77@intranet1 soon"), (101, "nothing 12 here"), (102, None), (103, ""), (100, "é please write to user77@intranet1 soon")]
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id bigint, text string, base int")
    found = find_personal_data(frame)
    rows = {r.doc_id: r for r in found.collect()}
    assert found.count() == len(docs)
    assert [tuple(s) for s in rows[100].spans] == [("email", 18, 34)] and rows[100].base == []
    assert all(rows[i].spans == rows[i].base and len(rows[i].base) == 1 for i in range(40))
    assert rows[101].spans == rows[102].spans == rows[103].spans == []
    clean = frame.withColumn("text_key", F.md5("text")).join(found.dropDuplicates(["text_key"]).select("text_key", "spans"), "text_key")
    assert {r.doc_id: r.t for r in clean.select("doc_id", redact(F.col("text"), F.col("spans")).alias("t")).collect()}[100] == "é please write to <email> soon"
    assert find_personal_data(frame.limit(0)).collect() == []


def test_context_finds_other_formats_and_several_tokens(spark):
    """Made-up numbers and addresses, written in other ways than the known ones around them."""
    docs = [(i, f"text {i} you can call +1 (743) 555-{3000 + i} after lunch or write to user{i}@host{i}.example soon") for i in range(40)]
    others = ["743-555-3824", "(743) 555-3824", "743 555 3824", "anna@intranet"]
    odd = [(100 + i, f"you can call {t} after lunch" if i < 3 else f"or write to {t} soon") for i, t in enumerate(others)]
    frame = spark.createDataFrame([*docs, *odd, (200, "you can call 12 after lunch")], "doc_id bigint, text string")
    found = {r.doc_id: [(s.kind, dict(odd)[r.doc_id][s.start:s.end]) for s in r.spans] if r.doc_id < 200 else r.spans
             for r in find_personal_data(frame).filter("doc_id >= 100").collect()}
    assert found == {100: [("phone", others[0])], 101: [("phone", others[1])], 102: [("phone", others[2])], 103: [("email", others[3])], 200: []}


def test_redaction_of_many_spans_takes_one_pass():
    """A made-up log of 32,000 addresses."""
    text = "10.0.0.1 " * 32_000
    spans = [{"kind": "ip", "start": i * 9, "end": i * 9 + 8} for i in range(32_000)]
    began = time.perf_counter()
    assert redacted(text, spans) == "<ip> " * 32_000
    scored = [{**s, "score": 1.0, "length": 8} for s in spans]
    assert best_spans([*scored, *({**s, "end": s["end"] + 5, "score": 0.5} for s in scored)]) == spans
    assert time.perf_counter() - began < 5


def test_overlapping_spans():
    spans = [{"kind": k, "start": a, "end": b} for k, a, b in [("ip", 2, 5), ("phone", 4, 8), ("card", 7, 9), ("email", 9, 10)]]
    assert redacted("ab345678xyz", spans) == "ab<ip><email>z" and redacted("", []) == ""
