-- Label table flags single-transaction customers; joined onto every transaction.
WITH labels AS (
  SELECT CustomerId, CAST(CASE WHEN count(*) = 1 THEN 1 ELSE 0 END AS INT) AS is_high_risk
  FROM transactions WHERE CustomerId IS NOT NULL GROUP BY CustomerId
)
SELECT t.TransactionId, t.ingested_at, t.CustomerId, labels.is_high_risk
FROM transactions t LEFT JOIN labels ON t.CustomerId = labels.CustomerId
