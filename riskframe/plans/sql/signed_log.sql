-- sign(x) * ln(1 + |x|) of Amount and Value per transaction.
SELECT TransactionId, ingested_at,
       sign(a) * ln(1 + abs(a)) AS amount_slog,
       sign(CAST(Value AS DOUBLE)) * ln(1 + abs(CAST(Value AS DOUBLE))) AS value_slog
FROM (SELECT *, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a FROM transactions)
