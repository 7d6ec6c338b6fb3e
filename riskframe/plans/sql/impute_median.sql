-- Null or NaN Amount and Value replaced by the column's interpolated median.
WITH m AS (
  SELECT quantile_cont(CASE WHEN isnan(Amount) THEN NULL ELSE Amount END, 0.5) AS ma,
         quantile_cont(CAST(Value AS DOUBLE), 0.5) AS mv FROM transactions
)
SELECT TransactionId, ingested_at,
       coalesce(CASE WHEN isnan(Amount) THEN NULL ELSE Amount END, m.ma) AS Amount,
       coalesce(CAST(Value AS DOUBLE), m.mv) AS Value
FROM transactions, m
