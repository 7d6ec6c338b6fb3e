-- Per column: null (or NaN) count and its share of all rows.
WITH c AS (
  SELECT count(*) AS n,
    count(TransactionId) AS c1, count(BatchId) AS c2, count(CustomerId) AS c3, count(CurrencyCode) AS c4,
    count(CountryCode) AS c5, count(ProviderId) AS c6, count(ProductCategory) AS c7, count(ChannelId) AS c8,
    count(CASE WHEN NOT isnan(Amount) THEN 1 END) AS c9, count(Value) AS c10, count(TransactionStartTime) AS c11,
    count(PricingStrategy) AS c12, count(ingested_at) AS c13
  FROM transactions
), l AS (
  SELECT 'TransactionId' AS column_name, n - c1 AS m, n FROM c UNION ALL
  SELECT 'BatchId', n - c2, n FROM c UNION ALL
  SELECT 'CustomerId', n - c3, n FROM c UNION ALL
  SELECT 'CurrencyCode', n - c4, n FROM c UNION ALL
  SELECT 'CountryCode', n - c5, n FROM c UNION ALL
  SELECT 'ProviderId', n - c6, n FROM c UNION ALL
  SELECT 'ProductCategory', n - c7, n FROM c UNION ALL
  SELECT 'ChannelId', n - c8, n FROM c UNION ALL
  SELECT 'Amount', n - c9, n FROM c UNION ALL
  SELECT 'Value', n - c10, n FROM c UNION ALL
  SELECT 'TransactionStartTime', n - c11, n FROM c UNION ALL
  SELECT 'PricingStrategy', n - c12, n FROM c UNION ALL
  SELECT 'ingested_at', n - c13, n FROM c
)
SELECT column_name, CAST(m AS BIGINT) AS missing_count, CASE WHEN n = 0 THEN NULL ELSE m / n END AS missing_pct FROM l
