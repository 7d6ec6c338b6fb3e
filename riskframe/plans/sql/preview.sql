-- First five rows in (TransactionId, ingested_at) order.
SELECT * FROM transactions ORDER BY TransactionId, ingested_at LIMIT 5
