"""Silences between active days, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from riskframe.operators.silence import return_curve


def test_open_and_ended_silences(spark):
    day = lambda n: dt.date(2025, 10, n)
    rows = [(1, day(1)), (1, day(1)), (1, day(2)), (1, day(5)), (2, day(3)), (3, day(5)), (None, day(9)), (4, None)]
    got = [tuple(r) for r in return_curve(spark.createDataFrame(rows, "CustomerId int, day date")).orderBy("days").collect()]
    # Customer 1 is silent for 1 and 3 days, customer 2 for 2 days and still is.
    assert [g[:3] for g in got] == [(1, 3, 1), (2, 2, 0), (3, 1, 1)]
    assert [g[3] for g in got] == pytest.approx([2 / 3, 2 / 3, 0])


def test_no_activity_gives_no_rows(spark):
    assert return_curve(spark.createDataFrame([], "CustomerId int, day date")).count() == 0
