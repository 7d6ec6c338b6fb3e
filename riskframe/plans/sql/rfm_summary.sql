-- count, mean, std, min, quartiles and max of the per-customer RFM columns.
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
), snap AS (SELECT max(ts) + INTERVAL 1 DAY AS snapshot FROM p),
r AS (
  SELECT CustomerId,
         CAST(floor((epoch_us(snap.snapshot) - epoch_us(max(ts))) / 86400000000.0) AS DOUBLE) AS recency,
         CAST(count(*) AS DOUBLE) AS frequency,
         CAST(coalesce(sum(TRY_CAST(a AS DECIMAL(38,10))), 0) AS DOUBLE) AS monetary
  FROM p, snap WHERE CustomerId IS NOT NULL GROUP BY CustomerId, snap.snapshot
), l AS (
  SELECT 'recency' AS column_name, recency AS v FROM r
  UNION ALL SELECT 'frequency', frequency FROM r
  UNION ALL SELECT 'monetary', monetary FROM r
)
SELECT column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM l GROUP BY column_name
