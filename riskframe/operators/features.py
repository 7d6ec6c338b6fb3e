"""Row-level feature steps: date parts and numeric column selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.columns import nan_to_null, parse_event_time
from riskframe.operators.customer import enrich_transactions

DATE_PART_COLUMNS = ["transaction_hour", "transaction_day", "transaction_month", "transaction_year"]


def date_parts(df: DataFrame, time_col: str) -> DataFrame:
    """Append hour, day of month, month and year of a timestamp column (all
    null when the time is null)."""
    t = F.col(time_col)
    return df.withColumns({
        "transaction_hour": F.hour(t).cast("int"),
        "transaction_day": F.dayofmonth(t).cast("int"),
        "transaction_month": F.month(t).cast("int"),
        "transaction_year": F.year(t).cast("int"),
    })


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of numeric columns, in table order, minus ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in skip]


def select_numeric(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Keep numeric columns other than ids and targets, values unchanged."""
    return df.select(*numeric_columns(df, exclude))


def parsed_transactions(tx: DataFrame, time_col: str = "TransactionStartTime") -> DataFrame:
    """Every row with its event time parsed in place. NaN amounts become null."""
    return tx.withColumns({time_col: parse_event_time(F.col(time_col)), "Amount": nan_to_null(F.col("Amount"))})


def with_date_parts(joined: DataFrame, tx: DataFrame, time_col: str = "TransactionStartTime") -> DataFrame:
    """``joined``, which has further columns than ``tx``, with the date parts set before these.
    Taken after a join, the parts are not moved and held in memory with the rows."""
    further = [c for c in joined.columns if c not in tx.columns]
    return date_parts(joined, time_col).select(*tx.columns, *DATE_PART_COLUMNS, *further)


def feature_table(tx: DataFrame, time_col: str = "TransactionStartTime", key: str = "CustomerId",
                  split_rows: int | None = None) -> DataFrame:
    """The enriched feature table: every row kept, the event time parsed in
    place, its date parts appended, and the customer's aggregates attached
    (null for a null customer). NaN amounts become null."""
    parsed = parsed_transactions(tx, time_col)
    return with_date_parts(enrich_transactions(parsed, key, "Amount", split_rows=split_rows), parsed, time_col)
