-- Every text category rewritten to the spelling that most rows hold.
WITH cells AS (
  SELECT c.name, c.value,
         nullif(regexp_replace(c.value, '^[\x09-\x0D \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS spelling
  FROM (SELECT unnest([{'name': 'CurrencyCode', 'value': CurrencyCode}, {'name': 'CountryCode', 'value': CountryCode},
                       {'name': 'ProviderId', 'value': ProviderId}, {'name': 'ProductCategory', 'value': ProductCategory},
                       {'name': 'ChannelId', 'value': ChannelId}]) AS c FROM transactions)
), counted AS (
  SELECT name, value, spelling,
         regexp_replace(lower(spelling), '[_\x09-\x0D \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '_', 'g') AS folded,
         count(*) OVER (PARTITION BY name, spelling) AS held
  FROM cells WHERE value IS NOT NULL
), dictionary AS (
  SELECT DISTINCT name, value,
         CASE WHEN spelling IS NOT NULL THEN first_value(spelling) OVER (PARTITION BY name, folded ORDER BY held DESC, spelling) END AS category
  FROM counted
)
SELECT TransactionId, BatchId, CustomerId, a.category AS CurrencyCode, b.category AS CountryCode, c.category AS ProviderId,
       d.category AS ProductCategory, e.category AS ChannelId, Amount, t.Value, TransactionStartTime, PricingStrategy, ingested_at
FROM transactions t
LEFT JOIN dictionary a ON a.name = 'CurrencyCode' AND a.value = t.CurrencyCode
LEFT JOIN dictionary b ON b.name = 'CountryCode' AND b.value = t.CountryCode
LEFT JOIN dictionary c ON c.name = 'ProviderId' AND c.value = t.ProviderId
LEFT JOIN dictionary d ON d.name = 'ProductCategory' AND d.value = t.ProductCategory
LEFT JOIN dictionary e ON e.name = 'ChannelId' AND e.value = t.ChannelId
