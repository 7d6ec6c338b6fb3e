"""Jobs around the saved model: it is trained once, then loaded; categories are weighed against the label."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from riskframe.operators import training as tr
from riskframe.plans import training
from riskframe.sources.tables import MODEL_CATEGORICALS, read_transactions


def test_category_report_counts_every_labelled_row(spark, small_dir):
    report = training.woe_category_report(spark, small_dir)
    sums = {r[0]: r[1] for r in report.groupBy("feature").agg(F.sum(F.col("events") + F.col("non_events"))).collect()}
    assert len(sums) == 5 and len(set(sums.values())) == 1
    assert report.where("iv IS NULL OR iv < 0").isEmpty()


def test_categories_are_replaced_by_their_weight(spark, odd_dir):
    encoded = training.woe_encode_categories(spark, odd_dir)
    assert encoded.columns == ["TransactionId", "ingested_at", tr.LABEL, *MODEL_CATEGORICALS]
    stored = read_transactions(spark, odd_dir).distinct()
    rows = encoded.join(stored.select("TransactionId", "ingested_at", *[F.col(c).alias(f"{c}_value") for c in MODEL_CATEGORICALS]),
                        ["TransactionId", "ingested_at"]).collect()
    assert len(rows) == read_transactions(spark, odd_dir).count()
    events = sum(r[tr.LABEL] == 1 for r in rows)
    others = sum(r[tr.LABEL] == 0 for r in rows)
    for column in MODEL_CATEGORICALS:
        counts = Counter((r[f"{column}_value"], r[tr.LABEL]) for r in rows)
        for r in rows:
            e, n = counts[r[f"{column}_value"], 1], counts[r[f"{column}_value"], 0]
            assert math.isclose(r[column], math.log(e / events / (n / others)) if e and n else 0, abs_tol=1e-9)
