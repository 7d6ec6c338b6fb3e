-- Parsed event time, its date parts and the customer's aggregates on every transaction.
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
), agg AS (
  SELECT CustomerId,
         CAST(coalesce(sum(TRY_CAST(a AS DECIMAL(38,10))), 0) AS DOUBLE) AS total_transaction_amount,
         CASE WHEN count(a) > 0 THEN CAST(sum(TRY_CAST(a AS DECIMAL(38,10))) AS DOUBLE) / count(a) END AS avg_transaction_amount,
         CAST(count(*) AS BIGINT) AS transaction_count,
         coalesce(stddev_samp(a), 0.0) AS std_transaction_amount
  FROM t WHERE CustomerId IS NOT NULL GROUP BY CustomerId
)
SELECT p.TransactionId, p.BatchId, p.CustomerId, p.CurrencyCode, p.CountryCode, p.ProviderId, p.ProductCategory, p.ChannelId,
       p.a AS Amount, p.Value, p.ts AS TransactionStartTime, p.PricingStrategy, p.ingested_at,
       CAST(hour(p.ts) AS INT) AS transaction_hour, CAST(day(p.ts) AS INT) AS transaction_day,
       CAST(month(p.ts) AS INT) AS transaction_month, CAST(year(p.ts) AS INT) AS transaction_year,
       agg.total_transaction_amount, agg.avg_transaction_amount, agg.transaction_count, agg.std_transaction_amount
FROM p LEFT JOIN agg ON p.CustomerId = agg.CustomerId
