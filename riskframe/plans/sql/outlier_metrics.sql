-- 1.5 IQR fences from exact quartiles; values strictly outside over all table rows.
WITH l AS (
  SELECT 'Amount' AS column_name, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS v FROM transactions
  UNION ALL SELECT 'Value', CAST(Value AS DOUBLE) FROM transactions
), q AS (
  SELECT column_name, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.75) AS q75 FROM l GROUP BY column_name
), f AS (
  SELECT column_name, q25 - 1.5 * (q75 - q25) AS lower_bound, q75 + 1.5 * (q75 - q25) AS upper_bound FROM q
)
SELECT f.column_name, f.lower_bound, f.upper_bound,
       CAST(count(CASE WHEN l.v < f.lower_bound OR l.v > f.upper_bound THEN 1 END) AS BIGINT) AS outlier_count,
       count(CASE WHEN l.v < f.lower_bound OR l.v > f.upper_bound THEN 1 END) / count(*) AS outlier_pct
FROM l JOIN f ON l.column_name = f.column_name
GROUP BY f.column_name, f.lower_bound, f.upper_bound
