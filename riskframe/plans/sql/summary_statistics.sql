-- Moments, exact interpolated quartiles and bias-corrected shape of Amount and Value.
WITH l AS (
  SELECT 'Amount' AS column_name, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS v FROM transactions
  UNION ALL SELECT 'Value', CAST(Value AS DOUBLE) FROM transactions
)
SELECT column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max,
       CASE WHEN count(v) < 3 THEN NULL WHEN stddev_pop(v) = 0 THEN 0.0 ELSE skewness(v) END AS skew,
       CASE WHEN count(v) < 4 THEN NULL WHEN stddev_pop(v) = 0 THEN 0.0 ELSE kurtosis(v) END AS kurtosis
FROM l GROUP BY column_name
