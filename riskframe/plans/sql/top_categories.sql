-- The four most frequent values of each categorical column.
WITH l AS (
  SELECT 'ChannelId' AS column_name, ChannelId AS v FROM transactions
  UNION ALL SELECT 'ProductCategory', ProductCategory FROM transactions
  UNION ALL SELECT 'ProviderId', ProviderId FROM transactions
  UNION ALL SELECT 'PricingStrategy', CAST(PricingStrategy AS VARCHAR) FROM transactions
), vc AS (
  SELECT column_name, v AS value, count(*) AS c FROM l WHERE v IS NOT NULL GROUP BY column_name, v
), r AS (
  SELECT column_name, value, c,
         row_number() OVER (PARTITION BY column_name ORDER BY c DESC, value ASC) AS rank FROM vc
)
SELECT column_name, CAST(rank AS INT) AS rank, value, CAST(c AS BIGINT) AS count FROM r WHERE rank <= 4
