-- The transaction table as it reads back from CSV: NaN becomes null.
SELECT TransactionId, BatchId, CustomerId, CurrencyCode, CountryCode, ProviderId, ProductCategory, ChannelId,
       CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount, Value, TransactionStartTime, PricingStrategy, ingested_at
FROM transactions
