-- Spearman matrix of Amount and Value: Pearson on mid-ranks over rows where both are present.
WITH w AS (SELECT CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a, CAST(Value AS DOUBLE) AS b FROM transactions),
both_ AS (SELECT a, b FROM w WHERE a IS NOT NULL AND b IS NOT NULL),
r AS (SELECT rank() OVER (ORDER BY a) + (count(*) OVER (PARTITION BY a) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY b) + (count(*) OVER (PARTITION BY b) - 1) / 2.0 AS rb FROM both_),
s AS (SELECT count(*) AS n, var_samp(ra) AS va, var_samp(rb) AS vb, corr(ra, rb) AS c FROM r),
d AS (SELECT count(a) AS na, var_samp(a) AS va, count(b) AS nb, var_samp(b) AS vb FROM w)
SELECT 'Amount' AS col_a, 'Amount' AS col_b, CASE WHEN na >= 2 AND va > 0 THEN 1.0 END AS corr FROM d UNION ALL
SELECT 'Value', 'Value', CASE WHEN nb >= 2 AND vb > 0 THEN 1.0 END FROM d UNION ALL
SELECT 'Amount', 'Value', CASE WHEN n >= 2 AND va > 0 AND vb > 0 THEN c END FROM s UNION ALL
SELECT 'Value', 'Amount', CASE WHEN n >= 2 AND va > 0 AND vb > 0 THEN c END FROM s
