-- Null categoricals replaced by the most frequent value (ties to the smallest).
WITH c AS (
  SELECT 'CurrencyCode' AS k, CurrencyCode AS v, NULL::DOUBLE AS num, count(*) AS n FROM transactions WHERE CurrencyCode IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'CountryCode', CountryCode, NULL, count(*) FROM transactions WHERE CountryCode IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'ProductCategory', ProductCategory, NULL, count(*) FROM transactions WHERE ProductCategory IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'ChannelId', ChannelId, NULL, count(*) FROM transactions WHERE ChannelId IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'PricingStrategy', CAST(PricingStrategy AS VARCHAR), PricingStrategy, count(*) FROM transactions WHERE PricingStrategy IS NOT NULL GROUP BY 2, 3
), r AS (SELECT k, v, row_number() OVER (PARTITION BY k ORDER BY n DESC, num ASC, v ASC) AS rn FROM c),
m AS (SELECT max(CASE WHEN k = 'CurrencyCode' THEN v END) AS cur, max(CASE WHEN k = 'CountryCode' THEN v END) AS cty,
             max(CASE WHEN k = 'ProductCategory' THEN v END) AS pc, max(CASE WHEN k = 'ChannelId' THEN v END) AS ch,
             CAST(max(CASE WHEN k = 'PricingStrategy' THEN v END) AS INT) AS ps FROM r WHERE rn = 1)
SELECT TransactionId, ingested_at, coalesce(CurrencyCode, m.cur) AS CurrencyCode, coalesce(CountryCode, m.cty) AS CountryCode,
       coalesce(ProductCategory, m.pc) AS ProductCategory, coalesce(ChannelId, m.ch) AS ChannelId,
       coalesce(PricingStrategy, m.ps) AS PricingStrategy
FROM transactions, m
