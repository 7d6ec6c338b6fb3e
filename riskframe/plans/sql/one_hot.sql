-- Indicator blocks of the five categoricals over each column's sorted distinct values; null or unseen gives zeros.
WITH v1 AS (SELECT list_sort(list(DISTINCT CurrencyCode)) AS l FROM transactions WHERE CurrencyCode IS NOT NULL),
v2 AS (SELECT list_sort(list(DISTINCT CountryCode)) AS l FROM transactions WHERE CountryCode IS NOT NULL),
v3 AS (SELECT list_sort(list(DISTINCT ProductCategory)) AS l FROM transactions WHERE ProductCategory IS NOT NULL),
v4 AS (SELECT list_sort(list(DISTINCT ChannelId)) AS l FROM transactions WHERE ChannelId IS NOT NULL),
v5 AS (SELECT list_sort(list(DISTINCT PricingStrategy)) AS l FROM transactions WHERE PricingStrategy IS NOT NULL)
SELECT t.TransactionId, t.ingested_at,
       CAST(list_concat(
         list_transform(coalesce(v1.l, []), lambda x: CASE WHEN x = t.CurrencyCode THEN 1 ELSE 0 END),
         list_transform(coalesce(v2.l, []), lambda x: CASE WHEN x = t.CountryCode THEN 1 ELSE 0 END),
         list_transform(coalesce(v3.l, []), lambda x: CASE WHEN x = t.ProductCategory THEN 1 ELSE 0 END),
         list_transform(coalesce(v4.l, []), lambda x: CASE WHEN x = t.ChannelId THEN 1 ELSE 0 END),
         list_transform(coalesce(v5.l, []), lambda x: CASE WHEN x = t.PricingStrategy THEN 1 ELSE 0 END)) AS INTEGER[]) AS encoded
FROM transactions t, v1, v2, v3, v4, v5
