-- Accuracy and class-1 precision, recall and F1 per model at score > 0.5.
WITH s AS (
  SELECT model_name, count(*) AS n,
         count(CASE WHEN score > 0.5 AND label = 1 THEN 1 END) AS tp, count(CASE WHEN score > 0.5 AND label = 0 THEN 1 END) AS fp,
         count(CASE WHEN score <= 0.5 AND label = 1 THEN 1 END) AS fn, count(CASE WHEN score <= 0.5 AND label = 0 THEN 1 END) AS tn
  FROM holdout_scores WHERE label IS NOT NULL AND score IS NOT NULL GROUP BY model_name
)
SELECT model_name, CAST(n AS BIGINT) AS rows,
       CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0.0 END AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM s
