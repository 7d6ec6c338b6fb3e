-- Rows per non-null value, share of the column's non-null rows, rank by count then value.
WITH l AS (
  SELECT 'CurrencyCode' AS column_name, CurrencyCode AS v FROM transactions
  UNION ALL SELECT 'CountryCode', CountryCode FROM transactions
  UNION ALL SELECT 'ProductCategory', ProductCategory FROM transactions
  UNION ALL SELECT 'ChannelId', ChannelId FROM transactions
  UNION ALL SELECT 'ProviderId', ProviderId FROM transactions
  UNION ALL SELECT 'PricingStrategy', CAST(PricingStrategy AS VARCHAR) FROM transactions
), vc AS (
  SELECT column_name, v AS value, count(*) AS c FROM l WHERE v IS NOT NULL GROUP BY column_name, v
)
SELECT column_name, value, CAST(c AS BIGINT) AS count, c / sum(c) OVER (PARTITION BY column_name) AS share,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY c DESC, value ASC) AS INT) AS rank
FROM vc
