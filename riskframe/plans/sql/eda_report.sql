-- The profile of the raw feed as one long table of (section, column_name, metric, value).
WITH c AS (
  SELECT count(*) AS n,
    count(TransactionId) AS c1, count(BatchId) AS c2, count(CustomerId) AS c3, count(CurrencyCode) AS c4,
    count(CountryCode) AS c5, count(ProviderId) AS c6, count(ProductCategory) AS c7, count(ChannelId) AS c8,
    count(CASE WHEN NOT isnan(Amount) THEN 1 END) AS c9, count(Value) AS c10, count(TransactionStartTime) AS c11,
    count(PricingStrategy) AS c12, count(ingested_at) AS c13
  FROM transactions
), nn AS (
  SELECT 'TransactionId' AS k, c1 AS v, n FROM c UNION ALL SELECT 'BatchId', c2, n FROM c UNION ALL
  SELECT 'CustomerId', c3, n FROM c UNION ALL SELECT 'CurrencyCode', c4, n FROM c UNION ALL
  SELECT 'CountryCode', c5, n FROM c UNION ALL SELECT 'ProviderId', c6, n FROM c UNION ALL
  SELECT 'ProductCategory', c7, n FROM c UNION ALL SELECT 'ChannelId', c8, n FROM c UNION ALL
  SELECT 'Amount', c9, n FROM c UNION ALL SELECT 'Value', c10, n FROM c UNION ALL
  SELECT 'TransactionStartTime', c11, n FROM c UNION ALL SELECT 'PricingStrategy', c12, n FROM c UNION ALL
  SELECT 'ingested_at', c13, n FROM c
), l AS (
  SELECT 'Amount' AS column_name, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS v FROM transactions
  UNION ALL SELECT 'Value', CAST(Value AS DOUBLE) FROM transactions
), st AS (
  SELECT column_name, CAST(count(v) AS DOUBLE) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
         quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max,
         CASE WHEN count(v) < 3 THEN NULL WHEN stddev_pop(v) = 0 THEN 0.0 ELSE skewness(v) END AS skew,
         CASE WHEN count(v) < 4 THEN NULL WHEN stddev_pop(v) = 0 THEN 0.0 ELSE kurtosis(v) END AS kurtosis,
         count(*) AS rows
  FROM l GROUP BY column_name
), f AS (
  SELECT column_name, q25 - 1.5 * (q75 - q25) AS lo, q75 + 1.5 * (q75 - q25) AS hi, rows FROM st
), o AS (
  SELECT f.column_name, f.lo, f.hi, CAST(count(CASE WHEN l.v < f.lo OR l.v > f.hi THEN 1 END) AS DOUBLE) AS oc, f.rows
  FROM l JOIN f ON l.column_name = f.column_name GROUP BY f.column_name, f.lo, f.hi, f.rows
), cl AS (
  SELECT 'ChannelId' AS column_name, ChannelId AS v FROM transactions
  UNION ALL SELECT 'ProductCategory', ProductCategory FROM transactions
  UNION ALL SELECT 'ProviderId', ProviderId FROM transactions
  UNION ALL SELECT 'PricingStrategy', CAST(PricingStrategy AS VARCHAR) FROM transactions
), vc AS (SELECT column_name, v, count(*) AS c FROM cl WHERE v IS NOT NULL GROUP BY column_name, v),
names AS (SELECT * FROM (VALUES ('ChannelId'), ('ProductCategory'), ('ProviderId'), ('PricingStrategy')) AS t(column_name)),
per AS (SELECT column_name, count(*) AS k, sum(c) AS n, max(c) AS top, sum(c * ln(c)) AS clnc FROM vc GROUP BY column_name),
cat AS (
  SELECT names.column_name, CAST(coalesce(per.k, 0) AS DOUBLE) AS k, per.top / per.n AS top_pct,
         ln(per.n) - per.clnc / per.n AS entropy
  FROM names LEFT JOIN per ON names.column_name = per.column_name
), w AS (SELECT CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a, CAST(Value AS DOUBLE) AS b FROM transactions),
pr AS (SELECT regr_count(b, a) AS nab, regr_sxx(b, a) AS sxx, regr_syy(b, a) AS syy, regr_sxy(b, a) AS sxy FROM w)
SELECT 'overview' AS section, k AS column_name, 'non_null' AS metric, CAST(v AS DOUBLE) AS value FROM nn
UNION ALL SELECT 'overview', '*', 'rows', CAST(n AS DOUBLE) FROM c
UNION ALL SELECT 'overview', '*', 'columns', 13.0
UNION ALL SELECT 'missing', k, 'missing_count', CAST(n - v AS DOUBLE) FROM nn
UNION ALL SELECT 'missing', k, 'missing_pct', CASE WHEN n = 0 THEN NULL ELSE (n - v) / n END FROM nn
UNION ALL SELECT 'summary', column_name, 'count', count FROM st
UNION ALL SELECT 'summary', column_name, 'mean', mean FROM st
UNION ALL SELECT 'summary', column_name, 'std', std FROM st
UNION ALL SELECT 'summary', column_name, 'min', min FROM st
UNION ALL SELECT 'summary', column_name, 'q25', q25 FROM st
UNION ALL SELECT 'summary', column_name, 'q50', q50 FROM st
UNION ALL SELECT 'summary', column_name, 'q75', q75 FROM st
UNION ALL SELECT 'summary', column_name, 'max', max FROM st
UNION ALL SELECT 'summary', column_name, 'skew', skew FROM st
UNION ALL SELECT 'summary', column_name, 'kurtosis', kurtosis FROM st
UNION ALL SELECT 'outliers', column_name, 'lower_bound', lo FROM o
UNION ALL SELECT 'outliers', column_name, 'upper_bound', hi FROM o
UNION ALL SELECT 'outliers', column_name, 'outlier_count', oc FROM o
UNION ALL SELECT 'outliers', column_name, 'outlier_pct', oc / rows FROM o
UNION ALL SELECT 'categories', column_name, 'num_categories', k FROM cat
UNION ALL SELECT 'categories', column_name, 'top_category_pct', top_pct FROM cat
UNION ALL SELECT 'categories', column_name, 'entropy', entropy FROM cat
UNION ALL SELECT 'correlation', 'Amount,Value', 'pearson',
       CASE WHEN nab >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END FROM pr
