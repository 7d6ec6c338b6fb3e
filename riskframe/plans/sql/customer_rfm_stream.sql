-- Latest parsed event time, recency against 2026-02-01, frequency and monetary per customer.
WITH t AS (
  SELECT CustomerId, Amount, regexp_replace(TransactionStartTime, '^\s+|\s+$', '', 'g') AS s FROM transactions
), p AS (
  SELECT CustomerId, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a,
         CASE WHEN regexp_matches(s, '^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(?:Z|[+-]\d{2}:\d{2})?)?$')
               AND coalesce(TRY_CAST(nullif(substr(s, 12, 2), '') AS INT), 0) <= 23
               AND coalesce(TRY_CAST(nullif(substr(s, 15, 2), '') AS INT), 0) <= 59
               AND coalesce(TRY_CAST(nullif(substr(s, 18, 2), '') AS INT), 0) <= 59
          THEN TRY_CAST(substr(s, 1, 10) || ' ' || CASE WHEN length(s) > 10
                 THEN regexp_extract(s, '^.{11}(\d{2}:\d{2}:\d{2}(\.\d{1,6})?)', 1) ELSE '00:00:00' END AS TIMESTAMP)
          END AS ts
  FROM t
)
SELECT CustomerId, max(ts) AS last_transaction_time,
       CAST(floor((epoch_us(TIMESTAMP '2026-02-01 00:00:00') - epoch_us(max(ts))) / 86400000000.0) AS BIGINT) AS recency,
       CAST(count(*) AS BIGINT) AS frequency,
       CAST(coalesce(sum(TRY_CAST(a AS DECIMAL(38,10))), 0) AS DOUBLE) AS monetary
FROM p WHERE CustomerId IS NOT NULL GROUP BY CustomerId
