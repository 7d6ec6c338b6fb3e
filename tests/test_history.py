"""Figures known at a moment against plain recalculation from all earlier rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from riskframe.operators.history import spending_before
from riskframe.plans.history import request_feature_audit

START = dt.datetime(2026, 1, 1)


def known(rows, customer, at):
    earlier = [x for c, t, x in rows if c == customer and t < at]
    amounts = [x for x in earlier if x is not None and not math.isnan(x)]
    return (math.fsum(amounts), math.fsum(amounts) / len(amounts) if amounts else None, len(earlier),
            statistics.stdev(amounts) if len(amounts) > 1 else 0.0)


def close(got, expected):
    return all((g is None) == (e is None) and (g is None or math.isclose(g, e, rel_tol=1e-8, abs_tol=1e-6))
               for g, e in zip(got, expected, strict=True))


def figures(row):
    return row.total_transaction_amount, row.avg_transaction_amount, row.transaction_count, row.std_transaction_amount


def test_large_customer_over_many_ranges(spark):
    """Made-up feed: one customer holds most rows, many at the same instant; amounts are large and close together."""
    rng = random.Random(2)
    rows = [(rng.choice([1, 1, 1, 1, 2, 3, None]), START + dt.timedelta(seconds=rng.randrange(400)),
             rng.choice([None, math.nan, 1e9 + rng.random(), 1e9, -5.25])) for _ in range(1500)]
    rows += [(4, START + dt.timedelta(seconds=s), 0.1) for s in range(5)] + [(5, START, None), (5, START, math.nan)]
    tx = spark.createDataFrame(rows, "CustomerId bigint, ingested_at timestamp, Amount double").repartition(6)
    asked = [(c, START + dt.timedelta(seconds=s)) for c in (1, 2, 4, 5, 99, None) for s in (0, 3, 200, 999)] + [(1, None), (1, START)]
    found = spending_before(tx, spark.createDataFrame(asked, "CustomerId bigint, at timestamp")).collect()
    assert len(found) == len(asked)
    for r in found:
        if r.CustomerId is None or r["at"] is None:
            assert figures(r) == (None,) * 4
        else:
            assert close(figures(r), known(rows, r.CustomerId, r["at"]))
            assert r.CustomerId != 4 or r.std_transaction_amount == 0


def test_later_rows_change_nothing(spark):
    rows = [(1, START + dt.timedelta(seconds=s), float(s * s)) for s in range(50)]
    asked = spark.createDataFrame([(1, START + dt.timedelta(seconds=30))], "CustomerId bigint, at timestamp")
    results = [spending_before(spark.createDataFrame(part, "CustomerId bigint, ingested_at timestamp, Amount double"), asked).collect()
               for part in (rows, rows[:30], rows + [(1, START + dt.timedelta(seconds=30), 1e12)])]
    assert results[0] == results[1] == results[2]
