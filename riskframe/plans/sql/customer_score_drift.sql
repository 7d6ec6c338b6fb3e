-- Scorecard probability per customer from rows ingested before 2026-01-01 UTC against the whole feed.
WITH t_b AS (
  SELECT CustomerId, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a,
         regexp_replace(TransactionStartTime, '^\s+|\s+$', '', 'g') AS s FROM transactions WHERE CustomerId IS NOT NULL AND ingested_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
), p_b AS (
  SELECT CustomerId, a, CASE WHEN regexp_matches(s, '^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(?:Z|[+-]\d{2}:\d{2})?)?$')
               AND coalesce(TRY_CAST(nullif(substr(s, 12, 2), '') AS INT), 0) <= 23
               AND coalesce(TRY_CAST(nullif(substr(s, 15, 2), '') AS INT), 0) <= 59
               AND coalesce(TRY_CAST(nullif(substr(s, 18, 2), '') AS INT), 0) <= 59
          THEN TRY_CAST(substr(s, 1, 10) || ' ' || CASE WHEN length(s) > 10
                 THEN regexp_extract(s, '^.{11}(\d{2}:\d{2}:\d{2}(\.\d{1,6})?)', 1) ELSE '00:00:00' END AS TIMESTAMP)
          END AS ts FROM t_b
), c_b AS (
  SELECT CustomerId,
         CAST(coalesce(sum(TRY_CAST(a AS DECIMAL(38,10))), 0) AS DOUBLE) AS TotalTransactionAmount,
         CASE WHEN count(a) > 0 THEN CAST(sum(TRY_CAST(a AS DECIMAL(38,10))) AS DOUBLE) / count(a) END AS AvgTransactionAmount,
         CAST(count(*) AS DOUBLE) AS TransactionCount,
         coalesce(stddev_samp(a), 0.0) AS TransactionStdAmount,
         CAST(hour(max(ts)) AS DOUBLE) AS TransactionHour, CAST(day(max(ts)) AS DOUBLE) AS TransactionDay,
         CAST(month(max(ts)) AS DOUBLE) AS TransactionMonth, CAST(year(max(ts)) AS DOUBLE) AS TransactionYear
  FROM p_b GROUP BY CustomerId
), z_b AS (
  SELECT c.CustomerId,
         sum(CASE WHEN sc.feature = '__intercept__' THEN sc.weight WHEN sc.scale = 0 THEN 0.0
                  ELSE coalesce(sc.weight * (CASE sc.feature
                        WHEN 'TotalTransactionAmount' THEN c.TotalTransactionAmount
                        WHEN 'AvgTransactionAmount' THEN c.AvgTransactionAmount
                        WHEN 'TransactionCount' THEN c.TransactionCount
                        WHEN 'TransactionStdAmount' THEN c.TransactionStdAmount
                        WHEN 'TransactionHour' THEN c.TransactionHour
                        WHEN 'TransactionDay' THEN c.TransactionDay
                        WHEN 'TransactionMonth' THEN c.TransactionMonth
                        WHEN 'TransactionYear' THEN c.TransactionYear END - sc.center) / sc.scale, 0.0) END) AS z
  FROM c_b c, scorecard sc GROUP BY c.CustomerId
),
before_ AS (SELECT CustomerId, 1.0 / (1.0 + exp(-z)) AS risk_probability,
       CAST(CASE WHEN 1.0 / (1.0 + exp(-z)) > 0.5 THEN 1 ELSE 0 END AS INT) AS risk_label
FROM z_b),
t_n AS (
  SELECT CustomerId, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a,
         regexp_replace(TransactionStartTime, '^\s+|\s+$', '', 'g') AS s FROM transactions WHERE CustomerId IS NOT NULL
), p_n AS (
  SELECT CustomerId, a, CASE WHEN regexp_matches(s, '^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(?:Z|[+-]\d{2}:\d{2})?)?$')
               AND coalesce(TRY_CAST(nullif(substr(s, 12, 2), '') AS INT), 0) <= 23
               AND coalesce(TRY_CAST(nullif(substr(s, 15, 2), '') AS INT), 0) <= 59
               AND coalesce(TRY_CAST(nullif(substr(s, 18, 2), '') AS INT), 0) <= 59
          THEN TRY_CAST(substr(s, 1, 10) || ' ' || CASE WHEN length(s) > 10
                 THEN regexp_extract(s, '^.{11}(\d{2}:\d{2}:\d{2}(\.\d{1,6})?)', 1) ELSE '00:00:00' END AS TIMESTAMP)
          END AS ts FROM t_n
), c_n AS (
  SELECT CustomerId,
         CAST(coalesce(sum(TRY_CAST(a AS DECIMAL(38,10))), 0) AS DOUBLE) AS TotalTransactionAmount,
         CASE WHEN count(a) > 0 THEN CAST(sum(TRY_CAST(a AS DECIMAL(38,10))) AS DOUBLE) / count(a) END AS AvgTransactionAmount,
         CAST(count(*) AS DOUBLE) AS TransactionCount,
         coalesce(stddev_samp(a), 0.0) AS TransactionStdAmount,
         CAST(hour(max(ts)) AS DOUBLE) AS TransactionHour, CAST(day(max(ts)) AS DOUBLE) AS TransactionDay,
         CAST(month(max(ts)) AS DOUBLE) AS TransactionMonth, CAST(year(max(ts)) AS DOUBLE) AS TransactionYear
  FROM p_n GROUP BY CustomerId
), z_n AS (
  SELECT c.CustomerId,
         sum(CASE WHEN sc.feature = '__intercept__' THEN sc.weight WHEN sc.scale = 0 THEN 0.0
                  ELSE coalesce(sc.weight * (CASE sc.feature
                        WHEN 'TotalTransactionAmount' THEN c.TotalTransactionAmount
                        WHEN 'AvgTransactionAmount' THEN c.AvgTransactionAmount
                        WHEN 'TransactionCount' THEN c.TransactionCount
                        WHEN 'TransactionStdAmount' THEN c.TransactionStdAmount
                        WHEN 'TransactionHour' THEN c.TransactionHour
                        WHEN 'TransactionDay' THEN c.TransactionDay
                        WHEN 'TransactionMonth' THEN c.TransactionMonth
                        WHEN 'TransactionYear' THEN c.TransactionYear END - sc.center) / sc.scale, 0.0) END) AS z
  FROM c_n c, scorecard sc GROUP BY c.CustomerId
),
now_ AS (SELECT CustomerId, 1.0 / (1.0 + exp(-z)) AS risk_probability,
       CAST(CASE WHEN 1.0 / (1.0 + exp(-z)) > 0.5 THEN 1 ELSE 0 END AS INT) AS risk_label
FROM z_n)
SELECT n.CustomerId, b.risk_probability AS risk_before, n.risk_probability AS risk_now,
       n.risk_probability - b.risk_probability AS delta, b.risk_label AS label_before, n.risk_label AS label_now,
       coalesce(b.risk_label <> n.risk_label, false) AS crossed
FROM now_ n LEFT JOIN before_ b ON n.CustomerId = b.CustomerId
