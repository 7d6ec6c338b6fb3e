-- Gaussian kernel density on 200 grid points, bandwidth s * n^(-1/5).
WITH l AS (
  SELECT 'Amount' AS column_name, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS v FROM transactions
  UNION ALL SELECT 'Value', CAST(Value AS DOUBLE) FROM transactions
), s AS (
  SELECT column_name, count(v) AS n, min(v) AS mn, max(v) AS mx, stddev_samp(v) * pow(count(v), -0.2) AS h
  FROM l GROUP BY column_name HAVING count(v) >= 2 AND stddev_samp(v) > 0
), vc AS (SELECT column_name, v, count(*) AS c FROM l WHERE v IS NOT NULL GROUP BY column_name, v),
g AS (SELECT s.*, r.point, s.mn + r.point * (s.mx - s.mn) / 199 AS x FROM s, range(200) AS r(point))
SELECT g.column_name, CAST(g.point AS INT) AS point, g.x,
       sum(vc.c * exp(-0.5 * ((g.x - vc.v) / g.h) * ((g.x - vc.v) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN vc ON g.column_name = vc.column_name
GROUP BY g.column_name, g.point, g.x, g.n, g.h
