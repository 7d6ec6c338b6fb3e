-- ROC points per model from a (0, 0) start, one per distinct score descending, collinear points dropped.
WITH c AS (
  SELECT model_name, score, count(CASE WHEN label = 1 THEN 1 END) AS pos, count(CASE WHEN label = 0 THEN 1 END) AS neg
  FROM holdout_scores WHERE label IS NOT NULL AND score IS NOT NULL GROUP BY model_name, score
), t AS (
  SELECT model_name, sum(pos) AS P, sum(neg) AS N FROM c GROUP BY model_name HAVING sum(pos) > 0 AND sum(neg) > 0
), r AS (
  SELECT c.*, t.P, t.N,
         sum(pos) OVER (PARTITION BY c.model_name ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
         sum(neg) OVER (PARTITION BY c.model_name ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp,
         row_number() OVER (PARTITION BY c.model_name ORDER BY score DESC) AS j,
         lead(pos) OVER (PARTITION BY c.model_name ORDER BY score DESC) AS pos_next,
         lead(neg) OVER (PARTITION BY c.model_name ORDER BY score DESC) AS neg_next
  FROM c JOIN t ON c.model_name = t.model_name
), k AS (
  SELECT * FROM r WHERE NOT (j > 1 AND pos_next IS NOT NULL AND pos = pos_next AND neg = neg_next)
)
SELECT model_name, CAST(0 AS INT) AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM t
UNION ALL
SELECT model_name, CAST(row_number() OVER (PARTITION BY model_name ORDER BY score DESC) AS INT), score, fp / N, tp / P FROM k
