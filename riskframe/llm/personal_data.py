"""Personal data in texts: fixed forms, and identifiers found by their context.

Four kinds have a fixed form: e-mail addresses, IP addresses, card numbers and
phone numbers. They are the seeds of a bootstrapped search. The words around
each identifier-like token of the corpus are its contexts. Contexts and tokens
form a graph; a context is trusted by the share of its tokens that are trusted,
and a token by its best context, in a few rounds of joins. Tokens, and runs of
neighbouring tokens, that have no fixed form but stand in trusted contexts are
added; how much they look like the context's seeds weighs in their score.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.session import ensure_checkpoint_dir

KINDS = ["email", "ip", "card", "phone"]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_NUMBER = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
_SPACE = re.compile(r"\s|\Z")
_WORD = re.compile(r"\S+")
#: Most neighbouring tokens that make up one identifier, as in a phone number written in groups.
MOST_TOKENS = 5


def emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def ips(text: str) -> Iterator[tuple[int, int]]:
    for run in _DOTTED.finditer(text):
        parts = list(_NUMBER.finditer(text, *run.span()))
        for i in range(0, len(parts) - 3, 4):
            if all(len(p[0].lstrip("0")) <= 3 and int(p[0].lstrip("0") or 0) <= 255 for p in parts[i:i + 4]):
                yield parts[i].start(), parts[i + 3].end()


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def cards(text: str) -> Iterator[tuple[int, int]]:
    for found in _CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            yield found.span()


def phones(text: str) -> Iterator[tuple[int, int]]:
    for found in _PHONE.finditer(text):
        if 8 <= sum("0" <= c <= "9" for c in found[0]) <= 15:
            yield found.span()


def fixed_forms(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by kind and start. Each kind is matched from the left without overlaps."""
    found = [("email", *s) for s in emails(text)] if "@" in text else []
    if any(d in text for d in "0123456789"):
        found += [(kind, *s) for kind, spans in (("ip", ips), ("card", cards), ("phone", phones)) for s in spans(text)]
    return found


def identifier_tokens(text: str, known: list[tuple[str, int, int]]) -> Iterator[tuple[str | None, int, int]]:
    """The known spans, and every other token with a digit or @ and run of such tokens, stripped of outer punctuation."""
    taken = sorted((a, b) for _, a, b in known)
    yield from known
    at, i = 0, 0
    run: list[int] = []  # starts of the neighbouring tokens up to here
    while mark := _MARK.search(text, at):
        while i < len(taken) and taken[i][1] <= mark.start():
            i += 1
        if i < len(taken) and taken[i][0] <= mark.start():
            at = taken[i][1]
            continue
        start, end = mark.start(), _SPACE.search(text, mark.start()).start()
        while start > at and not text[start - 1].isspace():
            start -= 1
        if i < len(taken):
            end = min(end, taken[i][0])
        run = [*run, start][-MOST_TOKENS:] if run and text[at:start] == " " else [start]
        at = end
        for first in run:
            token = text[first:end]
            left = len(token) - len(token.lstrip("\"'([{<=:;,.!?|*#$%&"))
            right = len(token.rstrip("\"')]}>=:;,.!?|*#$%&"))
            if left and token[left - 1] == "(" and ")" in token[left:right]:
                left -= 1
            if left < right:
                yield None, first + left, first + right


def contexts(text: str, start: int, end: int, reach: int = 60) -> list[str]:
    """Lower-cased surroundings of a span: two words before it, and one word on either side."""
    before = _WORD.findall(text[max(0, start - reach):start])[-2:]
    after = _WORD.findall(text[end:end + reach])[:1]
    out = [" ".join(before).lower() + " _"] if len(before) == 2 else []
    return out + ([f"{before[-1]} _ {after[0]}".lower()] if before and after else [])


def _find(batches):
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    tokens = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("token", pa.string()),
                                 ("contexts", pa.list_(pa.string()))]))
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            part = batch.slice(first, 500)
            found, seen = [], []
            for value in part.column(1):
                text = value.as_py() or ""
                known = fixed_forms(text)
                found.append([{"kind": k, "start": a, "end": b} for k, a, b in known])
                seen.append([{"kind": k, "start": a, "end": b, "token": text[a:b], "contexts": contexts(text, a, b)}
                             for k, a, b in identifier_tokens(text, known)])
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(found, spans), pa.array(seen, tokens)],
                                             ["id", "text_key", "base", "tokens"])


def look(token: Column) -> dict[str, Column]:
    """Coarse look of a token: whether it has letters, digits and @, and the logarithm of its length."""
    has = lambda pattern: token.rlike(pattern).cast("double")
    return {"letters": has(r"\p{L}"), "digits": has("[0-9]"), "at": has("@"), "size": F.log2(F.length(token))}


def likeness(token: Column) -> Column:
    """From 0 to 1, how much a token looks like the seeds whose mean look is in the row."""
    apart = {name: F.abs(value - F.col(f"seed_{name}")) for name, value in look(token).items()}
    return F.greatest(F.lit(0.0), 1 - 0.2 * apart["letters"] - 0.2 * apart["digits"] - 0.6 * apart["at"] - apart["size"] / 3)


def trusted_contexts(tokens: DataFrame, rounds: int, confidence: float, support: int) -> DataFrame:
    """(context, kind, trust, mean look of the seeds) of contexts whose tokens are nearly all of one kind.

    `tokens` has token, kind (null: not known) and context. Trust is the sum of
    the trust of the context's distinct tokens over their number plus one, where
    unknown tokens count by their likeness to the seeds; at least `support` of
    the tokens must be of fixed form.
    """
    edges = tokens.groupBy("context", "token").agg(F.max("kind").alias("kind")).checkpoint()
    known = edges.filter("kind IS NOT NULL")
    seeds = (known.groupBy("context", "kind").agg(F.count("*").alias("seeds"), *(F.avg(v).alias(f"seed_{n}") for n, v in look(F.col("token")).items()))
             .filter(F.col("seeds") >= support).withColumnRenamed("kind", "as_kind").checkpoint())
    near = edges.join(seeds, "context").select("context", "as_kind", "token", "kind", F.when(F.col("kind").isNull(), likeness(F.col("token")))
                                               .otherwise(1.0).alias("likeness")).checkpoint()
    known = known.select("token", F.col("kind").alias("as_kind")).distinct().withColumn("trust", F.lit(1.0))
    sizes = near.groupBy("context", "as_kind").agg(F.sum("likeness").alias("total"))
    trust, trusted = known, None
    for _ in range(rounds):
        held = near.join(trust, ["token", "as_kind"]).groupBy("context", "as_kind").agg(F.sum(F.col("trust") * F.col("likeness")).alias("held"))
        trusted = (held.join(sizes, ["context", "as_kind"]).withColumn("trust", F.col("held") / (F.col("total") + 1))
                   .filter(F.col("trust") >= confidence).select("context", "as_kind", "trust").checkpoint())
        learned = (near.filter("kind IS NULL").join(trusted, ["context", "as_kind"])
                   .groupBy("token", "as_kind").agg(F.max(F.col("trust") * F.col("likeness")).alias("trust")))
        trust = known.union(learned.join(known, ["token", "as_kind"], "left_anti"))
    return trusted.join(seeds.drop("seeds"), ["context", "as_kind"])


def best_spans(spans: list[dict]) -> list[dict]:
    """Of spans (score, length, start, end, kind) the best ones, then the longest, that overlap no better one; by start."""
    starts, kept = [], []
    for span in sorted(spans, key=lambda s: (s["score"], s["length"], s["start"], s["end"], s["kind"]), reverse=True):
        place = bisect_left(starts, span["end"])
        if not place or kept[place - 1]["end"] <= span["start"]:
            starts.insert(place, span["start"])
            kept.insert(place, {name: span[name] for name in ("kind", "start", "end")})
    return kept


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])))
def without_overlaps(spans: pa.Array) -> pa.Array:
    kept = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.array([best_spans(s.as_py() or []) for s in spans], kept)


def find_personal_data(docs: DataFrame, rounds: int = 3, confidence: float = 0.8, support: int = 5, least_score: float = 0.5, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Personal data of every whole text.

    Returns, per row of `docs`: the id, text_key (MD5 of the text), base (spans
    of fixed form) and spans (these and the ones found by context), each an
    array of (kind, start, end) in code points, end exclusive, ordered by kind
    as in `KINDS`, then start. Spans found by context overlap no other. Null and
    empty texts have none. Equal texts have equal results.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    span = "struct<kind:string,start:int,end:int>"
    found = texts.select("id", "text", F.md5("text").alias("text_key")).mapInArrow(
        _find, f"id {kind}, text_key string, base array<{span}>, "
               "tokens array<struct<kind:string,start:int,end:int,token:string,contexts:array<string>>>").checkpoint()
    tokens = (found.filter(F.size("tokens") > 0).dropDuplicates(["text_key"]).select("text_key", F.explode("tokens").alias("t"))
              .select("text_key", "t.*").withColumn("context", F.explode("contexts")).drop("contexts"))
    trusted = trusted_contexts(tokens, rounds, confidence, support)
    score = F.col("trust") * likeness(F.col("token"))
    added = (tokens.filter("kind IS NULL").join(trusted, "context").withColumn("score", score).filter(F.col("score") >= least_score)
             .groupBy("text_key", "start", "end", "as_kind").agg(F.sum("score").alias("score"))
             .groupBy("text_key").agg(F.collect_list(F.struct("score", (F.col("end") - F.col("start")).alias("length"), "start", "end",
                                                              F.col("as_kind").alias("kind"))).alias("added"))
             .select("text_key", without_overlaps("added").alias("added")))
    order = lambda s: F.struct(F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("place"), s["start"].alias("start"),
                               s["end"].alias("end"), s["kind"].alias("kind"))
    spans = F.transform(F.array_sort(F.transform(F.concat("base", "added"), order)),
                        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.drop("tokens").join(added, "text_key", "left").select(
        F.col("id").alias(id_column), "text_key", "base", F.when(F.col("added").isNull(), F.col("base")).otherwise(spans).alias("spans"))


def redacted(text: str, spans: list[dict]) -> str:
    """The text with every span replaced by its kind in angle brackets, in one pass."""
    out, at = [], 0
    for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in spans):
        if start >= at:
            out += [text[at:start], "<", kind, ">"]
        at = max(at, end)
    return "".join([*out, text[at:]])


@F.arrow_udf(T.StringType())
def _redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array([redacted(t.as_py(), s.as_py()) if t.is_valid and s.is_valid else None for t, s in zip(texts, spans, strict=True)], pa.string())


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; where spans overlap, the first one names them.

    Null if the text or the spans are null."""
    return _redact(text, spans)
