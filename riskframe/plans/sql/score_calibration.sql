-- Observed event rate against mean score per model and score decile (exact quantile edges, right-closed bins).
WITH s AS (SELECT model_name, score, label FROM holdout_scores WHERE label IS NOT NULL AND score IS NOT NULL),
e AS (SELECT model_name, quantile_cont(score, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
      FROM s GROUP BY model_name),
b AS (SELECT s.*, e.edges, len(list_filter(e.edges, lambda x: x < s.score)) AS bin
      FROM s JOIN e ON s.model_name = e.model_name)
SELECT model_name, CAST(bin AS INT) AS bin,
       CASE WHEN bin > 0 THEN edges[bin] END AS lower, CASE WHEN bin < 9 THEN edges[bin + 1] END AS upper,
       CAST(count(*) AS BIGINT) AS rows, avg(score) AS mean_score,
       avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS observed_rate,
       avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) - avg(score) AS gap
FROM b GROUP BY model_name, bin, edges
