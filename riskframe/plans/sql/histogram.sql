-- Fifty equal-width bins per numeric column, empty bins listed, max in the last bin.
WITH l AS (
  SELECT 'Amount' AS column_name, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS v FROM transactions
  UNION ALL SELECT 'Value', CAST(Value AS DOUBLE) FROM transactions
), s AS (
  SELECT column_name, min(v) AS mn, max(v) AS mx, (max(v) - min(v)) / 50 AS w FROM l
  GROUP BY column_name HAVING count(v) > 0
), b AS (
  SELECT l.column_name, CASE WHEN s.mx = s.mn THEN 0 ELSE least(CAST(floor((l.v - s.mn) / s.w) AS BIGINT), 49) END AS bin
  FROM l JOIN s ON l.column_name = s.column_name WHERE l.v IS NOT NULL
), c AS (SELECT column_name, bin, count(*) AS n FROM b GROUP BY column_name, bin),
g AS (
  SELECT s.column_name, s.mn, s.mx, s.w, r.bin FROM s, range(50) AS r(bin) WHERE s.mx > s.mn OR r.bin = 0
)
SELECT g.column_name, CAST(g.bin AS INT) AS bin,
       CASE WHEN g.mx = g.mn THEN g.mn ELSE g.mn + g.bin * g.w END AS bin_start,
       CASE WHEN g.mx = g.mn THEN g.mx ELSE g.mn + (g.bin + 1) * g.w END AS bin_end,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM g LEFT JOIN c ON g.column_name = c.column_name AND g.bin = c.bin
