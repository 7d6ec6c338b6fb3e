-- Latest delivered version of every transaction.
SELECT TransactionId, BatchId, CustomerId, CurrencyCode, CountryCode, ProviderId, ProductCategory, ChannelId,
       Amount, Value, TransactionStartTime, PricingStrategy, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY TransactionId ORDER BY ingested_at DESC) AS rn FROM transactions)
WHERE rn = 1
