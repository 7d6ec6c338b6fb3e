-- (x - mean) / population std of Amount and Value; a constant column gives 0.
WITH w AS (SELECT TransactionId, ingested_at, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a, CAST(Value AS DOUBLE) AS v FROM transactions),
s AS (SELECT avg(a) AS ma, stddev_pop(a) AS sa, avg(v) AS mv, stddev_pop(v) AS sv FROM w)
SELECT TransactionId, ingested_at,
       CASE WHEN a IS NULL THEN NULL WHEN sa = 0 THEN 0.0 ELSE (a - ma) / sa END AS Amount,
       CASE WHEN v IS NULL THEN NULL WHEN sv = 0 THEN 0.0 ELSE (v - mv) / sv END AS Value
FROM w, s
