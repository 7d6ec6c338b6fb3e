-- Per customer: exact-decimal total and mean of Amount, row count and sample std.
SELECT CustomerId,
       CAST(coalesce(sum(TRY_CAST(a AS DECIMAL(38,10))), 0) AS DOUBLE) AS total_transaction_amount,
       CASE WHEN count(a) > 0 THEN CAST(sum(TRY_CAST(a AS DECIMAL(38,10))) AS DOUBLE) / count(a) END AS avg_transaction_amount,
       CAST(count(*) AS BIGINT) AS transaction_count,
       coalesce(stddev_samp(a), 0.0) AS std_transaction_amount
FROM (SELECT CustomerId, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a FROM transactions)
WHERE CustomerId IS NOT NULL
GROUP BY CustomerId
