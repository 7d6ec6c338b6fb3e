-- Hour, day of month, month and year of the parsed event time.
WITH t AS (SELECT *, regexp_replace(TransactionStartTime, '^\s+|\s+$', '', 'g') AS s FROM transactions),
p AS (
  SELECT TransactionId, ingested_at,
       CASE WHEN regexp_matches(s, '^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(?:Z|[+-]\d{2}:\d{2})?)?$')
             AND coalesce(TRY_CAST(nullif(substr(s, 12, 2), '') AS INT), 0) <= 23
             AND coalesce(TRY_CAST(nullif(substr(s, 15, 2), '') AS INT), 0) <= 59
             AND coalesce(TRY_CAST(nullif(substr(s, 18, 2), '') AS INT), 0) <= 59
        THEN TRY_CAST(substr(s, 1, 10) || ' ' || CASE WHEN length(s) > 10
               THEN regexp_extract(s, '^.{11}(\d{2}:\d{2}:\d{2}(\.\d{1,6})?)', 1) ELSE '00:00:00' END AS TIMESTAMP)
       END AS ts
  FROM t
)
SELECT TransactionId, ingested_at, CAST(hour(ts) AS INT) AS transaction_hour, CAST(day(ts) AS INT) AS transaction_day,
       CAST(month(ts) AS INT) AS transaction_month, CAST(year(ts) AS INT) AS transaction_year
FROM p
