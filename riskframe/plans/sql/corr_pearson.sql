-- Pearson matrix of Amount and Value in long form, over rows where both are present.
WITH w AS (SELECT CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a, CAST(Value AS DOUBLE) AS b FROM transactions),
s AS (
  SELECT count(a) AS na, var_samp(a) AS va, count(b) AS nb, var_samp(b) AS vb,
         regr_count(b, a) AS nab, regr_sxx(b, a) AS sxx, regr_syy(b, a) AS syy, regr_sxy(b, a) AS sxy FROM w
)
SELECT 'Amount' AS col_a, 'Amount' AS col_b, CASE WHEN na >= 2 AND va > 0 THEN 1.0 END AS corr FROM s UNION ALL
SELECT 'Value', 'Value', CASE WHEN nb >= 2 AND vb > 0 THEN 1.0 END FROM s UNION ALL
SELECT 'Amount', 'Value', CASE WHEN nab >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END FROM s UNION ALL
SELECT 'Value', 'Amount', CASE WHEN nab >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END FROM s
