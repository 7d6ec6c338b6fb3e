"""CSV export files stored as lines: parse, type-check and quarantine.

Each file is its lines in ``line_no`` order, line 0 being the header. Every
other line is one record, parsed by Spark's CSV parser (``from_csv``) against
one declared all-text schema, so quoting rules are the standard ones: a field
is split at commas outside double quotes, a quoted field loses its quotes and
doubled quotes become one. Because the parser pads short records, the field
count is taken separately as one plus the number of commas outside quotes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import parse_event_time, trim_space

EXPORT_FIELDS = ["TransactionId", "CustomerId", "Amount", "Value", "TransactionStartTime", "CurrencyCode",
                 "CountryCode", "ProviderId", "ProductCategory", "ChannelId", "PricingStrategy"]

# Field text that means "missing" once surrounding white space is trimmed.
MISSING_TOKENS = ["NA", "null", "None", "N/A", "NaN", "#N/A", "n/a", "<NA>", "-NaN", ""]

# A double-quoted section with doubled quotes inside, written as an unrolled
# loop with possessive quantifiers so long fields do not recurse per character.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_INTEGER = r"^[+-]?[0-9]+(\.0+)?$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def field_count(text: Column) -> Column:
    """1 + commas outside double-quoted sections."""
    return F.size(F.split(F.regexp_replace(text, _QUOTED, ""), ",", -1))


def _missing_to_null(c: Column) -> Column:
    return F.when(~trim_space(c).isin(MISSING_TOKENS), c)


def parse_records(lines: DataFrame, fields: Sequence[str] = EXPORT_FIELDS, skip_repeated_header: bool = False,
                  text: str = "text") -> DataFrame:
    """One row per record line (not line 0, not empty) with its file_id,
    line_no, ``_fields`` (the field count) and one text column per field;
    missing-value tokens are null and short records are padded with nulls."""
    fields = list(fields)
    schema = ", ".join(f"`{f}` STRING" for f in fields)
    records = lines.where((F.col("line_no") > 0) & (F.col(text) != ""))
    if skip_repeated_header:
        records = records.where(F.col(text) != F.lit(",".join(fields)))
    parsed = records.withColumn("_p", F.from_csv(F.col(text), schema, {
        "quote": '"', "escape": '"', "nullValue": "\u0000", "emptyValue": "", "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1"}))
    return parsed.select("file_id", "line_no", F.col(text), field_count(F.col(text)).alias("_fields"),
                         *[_missing_to_null(F.col(f"_p.`{f}`")).alias(f) for f in fields])


def scan(lines: DataFrame, fields: Sequence[str] = EXPORT_FIELDS) -> DataFrame:
    """Records as named text fields; records with more fields than the header are dropped."""
    recs = parse_records(lines, fields)
    return recs.where(F.col("_fields") <= len(fields)).select("file_id", "line_no", *fields)


def _as_integer(c: Column, to: str = "bigint") -> Column:
    t = trim_space(c)
    return F.regexp_replace(t, r"\.0+$", "").try_cast(to)


def typed_export(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed rows, rejected lines with file_id, line_no and text).

    Valid: exactly 11 fields; TransactionId an integer; CustomerId, Value and
    PricingStrategy integers (surrounding spaces and a zero fraction allowed)
    or null; Amount a plain decimal or null. Unparsable times become null and
    stay valid. Empty lines and repeated header lines are skipped."""
    recs = parse_records(lines, EXPORT_FIELDS, skip_repeated_header=True)

    def int_ok(name, required=False):
        c = F.col(name)
        ok = trim_space(c).rlike(_INTEGER) & _as_integer(c).isNotNull()
        return ok if required else (c.isNull() | ok)

    amount_ok = F.col("Amount").isNull() | trim_space(F.col("Amount")).rlike(_DECIMAL)
    pricing_ok = F.col("PricingStrategy").isNull() | (
        trim_space(F.col("PricingStrategy")).rlike(_INTEGER) & _as_integer(F.col("PricingStrategy"), "int").isNotNull())
    valid = ((F.col("_fields") == len(EXPORT_FIELDS)) & int_ok("TransactionId", required=True)
             & int_ok("CustomerId") & int_ok("Value") & pricing_ok & amount_ok)
    checked = recs.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    good = checked.where("_valid").select(
        "file_id", "line_no",
        _as_integer(F.col("TransactionId")).alias("TransactionId"),
        _as_integer(F.col("CustomerId")).alias("CustomerId"),
        trim_space(F.col("Amount")).try_cast("double").alias("Amount"),
        _as_integer(F.col("Value")).alias("Value"),
        parse_event_time(F.col("TransactionStartTime")).alias("TransactionStartTime"),
        "CurrencyCode", "CountryCode", "ProviderId", "ProductCategory", "ChannelId",
        _as_integer(F.col("PricingStrategy"), "int").alias("PricingStrategy"))
    bad = checked.where(~F.col("_valid")).select("file_id", "line_no", "text")
    return good, bad
