-- Quartiles, whiskers at the most extreme values inside the fences, count outside, range.
WITH l AS (
  SELECT 'Amount' AS column_name, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS v FROM transactions
  UNION ALL SELECT 'Value', CAST(Value AS DOUBLE) FROM transactions
), q AS (
  SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM l GROUP BY column_name
), f AS (
  SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q WHERE median IS NOT NULL
)
SELECT f.column_name, f.q1, f.median, f.q3,
       min(CASE WHEN l.v >= f.lo THEN l.v END) AS lower_whisker,
       max(CASE WHEN l.v <= f.hi THEN l.v END) AS upper_whisker,
       CAST(count(CASE WHEN l.v < f.lo OR l.v > f.hi THEN 1 END) AS BIGINT) AS n_outliers,
       min(l.v) AS min, max(l.v) AS max
FROM l JOIN f ON l.column_name = f.column_name
GROUP BY f.column_name, f.q1, f.median, f.q3
