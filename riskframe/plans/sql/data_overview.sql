-- Per column: SQL type, count of present (non-null, non-NaN) values and the table's row count.
WITH c AS (
  SELECT count(*) AS n,
    count(TransactionId) AS c1, count(BatchId) AS c2, count(CustomerId) AS c3, count(CurrencyCode) AS c4,
    count(CountryCode) AS c5, count(ProviderId) AS c6, count(ProductCategory) AS c7, count(ChannelId) AS c8,
    count(CASE WHEN NOT isnan(Amount) THEN 1 END) AS c9, count(Value) AS c10, count(TransactionStartTime) AS c11,
    count(PricingStrategy) AS c12, count(ingested_at) AS c13
  FROM transactions
)
SELECT column_name, data_type, CAST(non_null AS BIGINT) AS non_null, CAST(n AS BIGINT) AS rows FROM (
  SELECT 'TransactionId' AS column_name, 'BIGINT' AS data_type, c1 AS non_null, n FROM c UNION ALL
  SELECT 'BatchId', 'BIGINT', c2, n FROM c UNION ALL
  SELECT 'CustomerId', 'BIGINT', c3, n FROM c UNION ALL
  SELECT 'CurrencyCode', 'STRING', c4, n FROM c UNION ALL
  SELECT 'CountryCode', 'STRING', c5, n FROM c UNION ALL
  SELECT 'ProviderId', 'STRING', c6, n FROM c UNION ALL
  SELECT 'ProductCategory', 'STRING', c7, n FROM c UNION ALL
  SELECT 'ChannelId', 'STRING', c8, n FROM c UNION ALL
  SELECT 'Amount', 'DOUBLE', c9, n FROM c UNION ALL
  SELECT 'Value', 'BIGINT', c10, n FROM c UNION ALL
  SELECT 'TransactionStartTime', 'STRING', c11, n FROM c UNION ALL
  SELECT 'PricingStrategy', 'INT', c12, n FROM c UNION ALL
  SELECT 'ingested_at', 'TIMESTAMP', c13, n FROM c)
