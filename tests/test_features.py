"""The feature table: date parts are taken after the customer join, so its shuffle moves narrower rows."""

from __future__ import annotations

from riskframe.operators.features import feature_table
from riskframe.sources.tables import TRANSACTIONS_SCHEMA


def test_date_parts_are_not_moved_by_the_customer_join(spark, capsys):
    names = TRANSACTIONS_SCHEMA.fieldNames()
    made_up = [{"TransactionId": i, "CustomerId": c, "Amount": a, "TransactionStartTime": t} for i, (c, a, t) in enumerate(
        [(1, 5.0, "2026-02-03T04:05:06Z"), (1, 7.0, "none"), (None, 1.0, "2025-12-31")])]
    tx = spark.createDataFrame([tuple(r.get(n) for n in names) for r in made_up], TRANSACTIONS_SCHEMA)
    table = feature_table(tx)
    assert table.columns == [*names, "transaction_hour", "transaction_day", "transaction_month", "transaction_year", "total_transaction_amount",
                             "avg_transaction_amount", "transaction_count", "std_transaction_amount"]
    rows = table.orderBy("TransactionId").select("transaction_hour", "transaction_day", "transaction_year", "total_transaction_amount").collect()
    assert [tuple(r) for r in rows] == [(4, 3, 2026, 12.0), (None, None, None, 12.0), (0, 31, 2025, None)]
    capsys.readouterr()
    table.explain(True)
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert plan.index("hour(") < plan.index("Join ")
