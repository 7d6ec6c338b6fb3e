"""CSV export lines: the Spark parser against Python's csv module, record by
record, on real export lines and on odd lines built here."""

from __future__ import annotations

import csv
import os

import pandas as pd

from riskframe.sources.csv_lines import EXPORT_FIELDS, MISSING_TOKENS, scan, typed_export
from riskframe.sources.tables import CSV_LINES_SCHEMA


def _brute_scan(lines: pd.DataFrame) -> dict:
    out = {}
    for r in lines.itertuples(index=False):
        if r.line_no == 0 or r.text == "":
            continue
        fields = next(csv.reader([r.text]))
        if len(fields) > len(EXPORT_FIELDS):
            continue
        fields += [None] * (len(EXPORT_FIELDS) - len(fields))
        out[(r.file_id, r.line_no)] = tuple(None if f is None or f.strip() in MISSING_TOKENS else f for f in fields)
    return out


def _spark_scan(spark, lines: pd.DataFrame) -> dict:
    df = spark.createDataFrame(lines, CSV_LINES_SCHEMA)
    return {(r["file_id"], r["line_no"]): tuple(r[f] for f in EXPORT_FIELDS) for r in scan(df).collect()}


def test_scan_matches_python_csv_on_export_lines(spark, data_root):
    lines = pd.read_parquet(os.path.join(data_root, "sf0.01", "csv_lines.parquet"))
    assert _spark_scan(spark, lines) == _brute_scan(lines)


def test_scan_and_ingest_on_odd_lines(spark):
    # Deliberately malformed export lines, made up for this test.
    header = ",".join(EXPORT_FIELDS)
    texts = [
        header,
        '1,10,"1,250.00",5,2025-11-02T10:00:00+03:00,UGX,UG,p1,"say ""hi""",app,2.0',
        "2, 11 ,NA,7,N/A,UGX,UG,p1,cat,web,2",
        "3,C-123,5.5,7,2025-11-02 10:00:00,UGX,UG,p1,cat,web,2",
        "4,12,abc,7,2025-11-02,UGX,UG,p1,cat,web,2",
        "5,13,1.5,7",
        "6,14,1.5,7,x,UGX,UG,p1,cat,web,2,extra",
        "",
        header,
        '7,15,-2.25,8,"",,UG,p1,cat,web,null',
    ]
    lines = pd.DataFrame({"file_id": 1, "line_no": range(len(texts)), "text": texts})
    assert _spark_scan(spark, lines) == _brute_scan(lines)
    good, bad = typed_export(spark.createDataFrame(lines, CSV_LINES_SCHEMA))
    valid = {r["TransactionId"]: r for r in good.collect()}
    assert sorted(valid) == [2, 7]
    assert valid[2]["CustomerId"] == 11 and valid[2]["Amount"] is None and valid[2]["TransactionStartTime"] is None
    assert valid[7]["PricingStrategy"] is None and valid[7]["CurrencyCode"] is None
    rejected = sorted(r["line_no"] for r in bad.collect())
    assert rejected == [1, 3, 4, 5, 6]
