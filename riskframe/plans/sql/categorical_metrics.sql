-- Distinct values, top value share and entropy in nats per categorical column.
WITH l AS (
  SELECT 'ChannelId' AS column_name, ChannelId AS v FROM transactions
  UNION ALL SELECT 'ProductCategory', ProductCategory FROM transactions
  UNION ALL SELECT 'ProviderId', ProviderId FROM transactions
  UNION ALL SELECT 'PricingStrategy', CAST(PricingStrategy AS VARCHAR) FROM transactions
), vc AS (
  SELECT column_name, v, count(*) AS c FROM l WHERE v IS NOT NULL GROUP BY column_name, v
), names AS (
  SELECT * FROM (VALUES ('ChannelId'), ('ProductCategory'), ('ProviderId'), ('PricingStrategy')) AS t(column_name)
), per AS (
  SELECT column_name, count(*) AS k, sum(c) AS n, max(c) AS top, sum(c * ln(c)) AS clnc FROM vc GROUP BY column_name
)
SELECT names.column_name, CAST(coalesce(per.k, 0) AS BIGINT) AS num_categories,
       per.top / per.n AS top_category_pct, ln(per.n) - per.clnc / per.n AS entropy
FROM names LEFT JOIN per ON names.column_name = per.column_name
