-- Population stability index of the 8 model features per UTC ingest week from 2026-01-01 on, against earlier rows.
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
  SELECT CustomerId, date_trunc('week', timezone('UTC', ingested_at)) AS week, ingested_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AS later,
         CAST(coalesce(sum(TRY_CAST(a AS DECIMAL(38,10))), 0) AS DOUBLE) AS total_transaction_amount,
         CASE WHEN count(a) > 0 THEN CAST(sum(TRY_CAST(a AS DECIMAL(38,10))) AS DOUBLE) / count(a) END AS avg_transaction_amount,
         CAST(count(*) AS BIGINT) AS transaction_count,
         coalesce(stddev_samp(a), 0.0) AS std_transaction_amount
  FROM t WHERE CustomerId IS NOT NULL GROUP BY ALL
),
fb AS (SELECT p.TransactionId, p.BatchId, p.CustomerId, p.CurrencyCode, p.CountryCode, p.ProviderId, p.ProductCategory, p.ChannelId,
       p.a AS Amount, p.Value, p.ts AS TransactionStartTime, p.PricingStrategy, p.ingested_at,
       CAST(hour(p.ts) AS INT) AS transaction_hour, CAST(day(p.ts) AS INT) AS transaction_day,
       CAST(month(p.ts) AS INT) AS transaction_month, CAST(year(p.ts) AS INT) AS transaction_year,
       agg.total_transaction_amount, agg.avg_transaction_amount, agg.transaction_count, agg.std_transaction_amount
FROM p LEFT JOIN agg ON p.CustomerId = agg.CustomerId
     AND date_trunc('week', timezone('UTC', p.ingested_at)) = agg.week AND (p.ingested_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00') = agg.later),
ref AS (
  SELECT 'total_transaction_amount' AS feature, CAST(total_transaction_amount AS DOUBLE) AS value FROM fb WHERE ingested_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
  UNION ALL SELECT 'avg_transaction_amount' AS feature, CAST(avg_transaction_amount AS DOUBLE) AS value FROM fb WHERE ingested_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
  UNION ALL SELECT 'transaction_count' AS feature, CAST(transaction_count AS DOUBLE) AS value FROM fb WHERE ingested_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
  UNION ALL SELECT 'std_transaction_amount' AS feature, CAST(std_transaction_amount AS DOUBLE) AS value FROM fb WHERE ingested_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
  UNION ALL SELECT 'transaction_hour' AS feature, CAST(transaction_hour AS DOUBLE) AS value FROM fb WHERE ingested_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
  UNION ALL SELECT 'transaction_day' AS feature, CAST(transaction_day AS DOUBLE) AS value FROM fb WHERE ingested_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
  UNION ALL SELECT 'transaction_month' AS feature, CAST(transaction_month AS DOUBLE) AS value FROM fb WHERE ingested_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
  UNION ALL SELECT 'transaction_year' AS feature, CAST(transaction_year AS DOUBLE) AS value FROM fb WHERE ingested_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
), cur AS (
  SELECT 'total_transaction_amount' AS feature, CAST(date_trunc('week', timezone('UTC', ingested_at)) AS DATE) AS week_start, CAST(total_transaction_amount AS DOUBLE) AS value FROM fb WHERE ingested_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
  UNION ALL SELECT 'avg_transaction_amount' AS feature, CAST(date_trunc('week', timezone('UTC', ingested_at)) AS DATE) AS week_start, CAST(avg_transaction_amount AS DOUBLE) AS value FROM fb WHERE ingested_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
  UNION ALL SELECT 'transaction_count' AS feature, CAST(date_trunc('week', timezone('UTC', ingested_at)) AS DATE) AS week_start, CAST(transaction_count AS DOUBLE) AS value FROM fb WHERE ingested_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
  UNION ALL SELECT 'std_transaction_amount' AS feature, CAST(date_trunc('week', timezone('UTC', ingested_at)) AS DATE) AS week_start, CAST(std_transaction_amount AS DOUBLE) AS value FROM fb WHERE ingested_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
  UNION ALL SELECT 'transaction_hour' AS feature, CAST(date_trunc('week', timezone('UTC', ingested_at)) AS DATE) AS week_start, CAST(transaction_hour AS DOUBLE) AS value FROM fb WHERE ingested_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
  UNION ALL SELECT 'transaction_day' AS feature, CAST(date_trunc('week', timezone('UTC', ingested_at)) AS DATE) AS week_start, CAST(transaction_day AS DOUBLE) AS value FROM fb WHERE ingested_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
  UNION ALL SELECT 'transaction_month' AS feature, CAST(date_trunc('week', timezone('UTC', ingested_at)) AS DATE) AS week_start, CAST(transaction_month AS DOUBLE) AS value FROM fb WHERE ingested_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
  UNION ALL SELECT 'transaction_year' AS feature, CAST(date_trunc('week', timezone('UTC', ingested_at)) AS DATE) AS week_start, CAST(transaction_year AS DOUBLE) AS value FROM fb WHERE ingested_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
), edges AS (
  SELECT feature, list_sort(list_distinct(quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]))) AS e FROM ref WHERE value IS NOT NULL GROUP BY feature
), rb AS (
  SELECT r.feature, CASE WHEN r.value IS NULL THEN -1 ELSE len(list_filter(coalesce(edges.e, []), lambda x: x < r.value)) END AS bin
  FROM ref r LEFT JOIN edges ON r.feature = edges.feature
), cb AS (
  SELECT c.feature, c.week_start, CASE WHEN c.value IS NULL THEN -1 ELSE len(list_filter(coalesce(edges.e, []), lambda x: x < c.value)) END AS bin
  FROM cur c LEFT JOIN edges ON c.feature = edges.feature
), ref_bins AS (SELECT feature, bin, count(*) AS n_ref FROM rb GROUP BY feature, bin),
ref_tot AS (SELECT feature, sum(n_ref) AS t_ref FROM ref_bins GROUP BY feature),
now_bins AS (SELECT feature, week_start, bin, count(*) AS n_now FROM cb GROUP BY feature, week_start, bin),
now_tot AS (SELECT feature, week_start, sum(n_now) AS t_now FROM now_bins GROUP BY feature, week_start),
grid AS (
  SELECT DISTINCT feature, week_start, bin, t_now FROM (
    SELECT nt.feature, nt.week_start, rbn.bin, nt.t_now FROM now_tot nt JOIN ref_bins rbn ON nt.feature = rbn.feature
    UNION ALL
    SELECT nb.feature, nb.week_start, nb.bin, nt.t_now FROM now_bins nb JOIN now_tot nt
      ON nb.feature = nt.feature AND nb.week_start = nt.week_start)
), cells AS (
  SELECT g.feature, g.week_start, g.t_now,
         greatest(coalesce(nb.n_now, 0) / g.t_now, 1e-4) AS a,
         greatest(coalesce(rbn.n_ref, 0) / rt.t_ref, 1e-4) AS e
  FROM grid g
  LEFT JOIN now_bins nb ON g.feature = nb.feature AND g.week_start = nb.week_start AND g.bin = nb.bin
  LEFT JOIN ref_bins rbn ON g.feature = rbn.feature AND g.bin = rbn.bin
  LEFT JOIN ref_tot rt ON g.feature = rt.feature
)
SELECT feature, week_start, CAST(max(t_now) AS BIGINT) AS rows, sum((a - e) * ln(a / e)) AS psi
FROM cells GROUP BY feature, week_start
