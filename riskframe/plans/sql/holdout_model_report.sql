-- Threshold metrics, exact AUC and AUC rank per model.
WITH s AS (
  SELECT model_name, count(*) AS n,
         count(CASE WHEN score > 0.5 AND label = 1 THEN 1 END) AS tp, count(CASE WHEN score > 0.5 AND label = 0 THEN 1 END) AS fp,
         count(CASE WHEN score <= 0.5 AND label = 1 THEN 1 END) AS fn, count(CASE WHEN score <= 0.5 AND label = 0 THEN 1 END) AS tn
  FROM holdout_scores WHERE label IS NOT NULL AND score IS NOT NULL GROUP BY model_name
), c AS (
  SELECT model_name, score, count(CASE WHEN label = 1 THEN 1 END) AS pos, count(CASE WHEN label = 0 THEN 1 END) AS neg
  FROM holdout_scores WHERE label IS NOT NULL AND score IS NOT NULL GROUP BY model_name, score
), r AS (
  SELECT *, sum(neg) OVER (PARTITION BY model_name ORDER BY score ROWS UNBOUNDED PRECEDING) AS cum_neg FROM c
), a AS (
  SELECT model_name, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN CAST(sum(CAST(pos AS HUGEINT) * (2 * cum_neg - neg)) AS DOUBLE) / (2.0 * sum(pos) * sum(neg)) END AS roc_auc
  FROM r GROUP BY model_name
)
SELECT s.model_name, CAST(n AS BIGINT) AS rows,
       CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0.0 END AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1,
       a.roc_auc,
       CAST(row_number() OVER (ORDER BY a.roc_auc DESC NULLS LAST, s.model_name) AS INT) AS rank
FROM s LEFT JOIN a ON s.model_name = a.model_name
