-- Kendall tau-b matrix of Amount and Value over rows where both are present (brute-force pair sum over distinct points).
WITH w AS (SELECT CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a, CAST(Value AS DOUBLE) AS b FROM transactions),
p AS (SELECT a, b, count(*) AS c FROM w WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY a, b),
s AS (SELECT coalesce(sum(CAST(p1.c AS HUGEINT) * p2.c * CAST(sign(p2.b - p1.b) AS INTEGER)), 0) AS s
      FROM p p1 JOIN p p2 ON p1.a < p2.a),
n AS (SELECT CAST(sum(c) AS HUGEINT) AS n FROM p),
ta AS (SELECT coalesce(sum(CAST(k AS HUGEINT) * (k - 1) / 2), 0) AS ta FROM (SELECT sum(c) AS k FROM p GROUP BY a)),
tb AS (SELECT coalesce(sum(CAST(k AS HUGEINT) * (k - 1) / 2), 0) AS tb FROM (SELECT sum(c) AS k FROM p GROUP BY b)),
t AS (SELECT n.n, s.s, CAST(n.n * (n.n - 1) / 2 AS DOUBLE) AS n0, CAST(ta.ta AS DOUBLE) AS ta, CAST(tb.tb AS DOUBLE) AS tb
      FROM n, s, ta, tb),
tau AS (SELECT CASE WHEN n >= 2 AND (n0 - ta) * (n0 - tb) > 0 THEN CAST(s AS DOUBLE) / sqrt((n0 - ta) * (n0 - tb)) END AS tau FROM t),
d AS (SELECT count(a) AS na, var_samp(a) AS va, count(b) AS nb, var_samp(b) AS vb FROM w)
SELECT 'Amount' AS col_a, 'Amount' AS col_b, CASE WHEN na >= 2 AND va > 0 THEN 1.0 END AS corr FROM d UNION ALL
SELECT 'Value', 'Value', CASE WHEN nb >= 2 AND vb > 0 THEN 1.0 END FROM d UNION ALL
SELECT 'Amount', 'Value', tau FROM tau UNION ALL
SELECT 'Value', 'Amount', tau FROM tau
