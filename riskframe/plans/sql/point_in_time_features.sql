-- Every transaction with its customer's aggregates over strictly earlier arrivals, and its own date parts.
WITH t AS (
  SELECT *, regexp_replace(TransactionStartTime, '^\s+|\s+$', '', 'g') AS s,
         CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a FROM transactions
), p AS (
  SELECT *, CASE WHEN regexp_matches(s, '^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(?:Z|[+-]\d{2}:\d{2})?)?$')
               AND coalesce(TRY_CAST(nullif(substr(s, 12, 2), '') AS INT), 0) <= 23
               AND coalesce(TRY_CAST(nullif(substr(s, 15, 2), '') AS INT), 0) <= 59
               AND coalesce(TRY_CAST(nullif(substr(s, 18, 2), '') AS INT), 0) <= 59
          THEN TRY_CAST(substr(s, 1, 10) || ' ' || CASE WHEN length(s) > 10
                 THEN regexp_extract(s, '^.{11}(\d{2}:\d{2}:\d{2}(\.\d{1,6})?)', 1) ELSE '00:00:00' END AS TIMESTAMP)
          END AS ts
  FROM t
), known AS (
  SELECT *, CAST(coalesce(sum(CAST(a AS DECIMAL(38,10))) OVER before, 0) AS DOUBLE) AS total, count(a) OVER before AS amounts,
         count(*) OVER before AS earlier, coalesce(stddev_samp(a) OVER before, 0.0) AS std
  FROM p
  WINDOW before AS (PARTITION BY CustomerId ORDER BY ingested_at
                    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT TransactionId, ingested_at, CustomerId,
       CASE WHEN CustomerId IS NOT NULL THEN total END AS total_transaction_amount,
       CASE WHEN CustomerId IS NOT NULL AND amounts > 0 THEN total / amounts END AS avg_transaction_amount,
       CASE WHEN CustomerId IS NOT NULL THEN CAST(earlier AS BIGINT) END AS transaction_count,
       CASE WHEN CustomerId IS NOT NULL THEN std END AS std_transaction_amount,
       CAST(hour(ts) AS INT) AS transaction_hour, CAST(day(ts) AS INT) AS transaction_day,
       CAST(month(ts) AS INT) AS transaction_month, CAST(year(ts) AS INT) AS transaction_year
FROM known
