-- Median fill and population scaling of the 8 numeric features, mode fill and sorted one-hot of the 5 categoricals, fitted and applied on every feature-table row.
WITH t AS (
  SELECT *, regexp_replace(TransactionStartTime, '^\s+|\s+$', '', 'g') AS s,
         CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a FROM transactions
), p AS (
  SELECT *, CASE WHEN regexp_matches(s, '^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(?:Z|[+-]\d{2}:\d{2})?)?$')
               AND coalesce(TRY_CAST(nullif(substr(s, 12, 2), '') AS INT), 0) <= 23
               AND coalesce(TRY_CAST(nullif(substr(s, 15, 2), '') AS INT), 0) <= 59
               AND coalesce(TRY_CAST(nullif(substr(s, 18, 2), '') AS INT), 0) <= 59
          THEN TRY_CAST(substr(s, 1, 10) || ' ' || CASE WHEN length(s) > 10
                 THEN regexp_extract(s, '^.{11}(\d{2}:\d{2}:\d{2}(\.\d{1,6})?)', 1) ELSE '00:00:00' END AS TIMESTAMP)
          END AS ts
  FROM t
), agg AS (
  SELECT CustomerId,
         CAST(coalesce(sum(TRY_CAST(a AS DECIMAL(38,10))), 0) AS DOUBLE) AS total_transaction_amount,
         CASE WHEN count(a) > 0 THEN CAST(sum(TRY_CAST(a AS DECIMAL(38,10))) AS DOUBLE) / count(a) END AS avg_transaction_amount,
         CAST(count(*) AS BIGINT) AS transaction_count,
         coalesce(stddev_samp(a), 0.0) AS std_transaction_amount
  FROM t WHERE CustomerId IS NOT NULL GROUP BY CustomerId
),
fb AS (SELECT p.TransactionId, p.BatchId, p.CustomerId, p.CurrencyCode, p.CountryCode, p.ProviderId, p.ProductCategory, p.ChannelId,
       p.a AS Amount, p.Value, p.ts AS TransactionStartTime, p.PricingStrategy, p.ingested_at,
       CAST(hour(p.ts) AS INT) AS transaction_hour, CAST(day(p.ts) AS INT) AS transaction_day,
       CAST(month(p.ts) AS INT) AS transaction_month, CAST(year(p.ts) AS INT) AS transaction_year,
       agg.total_transaction_amount, agg.avg_transaction_amount, agg.transaction_count, agg.std_transaction_amount
FROM p LEFT JOIN agg ON p.CustomerId = agg.CustomerId),
fit AS (SELECT * FROM fb),
med AS (SELECT quantile_cont(CAST(total_transaction_amount AS DOUBLE), 0.5) AS m0, quantile_cont(CAST(avg_transaction_amount AS DOUBLE), 0.5) AS m1, quantile_cont(CAST(transaction_count AS DOUBLE), 0.5) AS m2, quantile_cont(CAST(std_transaction_amount AS DOUBLE), 0.5) AS m3, quantile_cont(CAST(transaction_hour AS DOUBLE), 0.5) AS m4, quantile_cont(CAST(transaction_day AS DOUBLE), 0.5) AS m5, quantile_cont(CAST(transaction_month AS DOUBLE), 0.5) AS m6, quantile_cont(CAST(transaction_year AS DOUBLE), 0.5) AS m7 FROM fit),
filled AS (SELECT coalesce(CAST(total_transaction_amount AS DOUBLE), med.m0) AS f0, coalesce(CAST(avg_transaction_amount AS DOUBLE), med.m1) AS f1, coalesce(CAST(transaction_count AS DOUBLE), med.m2) AS f2, coalesce(CAST(std_transaction_amount AS DOUBLE), med.m3) AS f3, coalesce(CAST(transaction_hour AS DOUBLE), med.m4) AS f4, coalesce(CAST(transaction_day AS DOUBLE), med.m5) AS f5, coalesce(CAST(transaction_month AS DOUBLE), med.m6) AS f6, coalesce(CAST(transaction_year AS DOUBLE), med.m7) AS f7 FROM fit, med),
sc AS (SELECT avg(f0) AS a0, stddev_pop(f0) AS s0, avg(f1) AS a1, stddev_pop(f1) AS s1, avg(f2) AS a2, stddev_pop(f2) AS s2, avg(f3) AS a3, stddev_pop(f3) AS s3, avg(f4) AS a4, stddev_pop(f4) AS s4, avg(f5) AS a5, stddev_pop(f5) AS s5, avg(f6) AS a6, stddev_pop(f6) AS s6, avg(f7) AS a7, stddev_pop(f7) AS s7 FROM filled),
mode0 AS (SELECT max(v) AS mv0 FROM (SELECT CurrencyCode AS v, count(*) AS n FROM fit WHERE CurrencyCode IS NOT NULL GROUP BY CurrencyCode ORDER BY n DESC, v ASC LIMIT 1)),
voc0 AS (SELECT list_sort(list(DISTINCT CurrencyCode)) AS l FROM fit WHERE CurrencyCode IS NOT NULL),
mode1 AS (SELECT max(v) AS mv1 FROM (SELECT CountryCode AS v, count(*) AS n FROM fit WHERE CountryCode IS NOT NULL GROUP BY CountryCode ORDER BY n DESC, v ASC LIMIT 1)),
voc1 AS (SELECT list_sort(list(DISTINCT CountryCode)) AS l FROM fit WHERE CountryCode IS NOT NULL),
mode2 AS (SELECT max(v) AS mv2 FROM (SELECT ProductCategory AS v, count(*) AS n FROM fit WHERE ProductCategory IS NOT NULL GROUP BY ProductCategory ORDER BY n DESC, v ASC LIMIT 1)),
voc2 AS (SELECT list_sort(list(DISTINCT ProductCategory)) AS l FROM fit WHERE ProductCategory IS NOT NULL),
mode3 AS (SELECT max(v) AS mv3 FROM (SELECT ChannelId AS v, count(*) AS n FROM fit WHERE ChannelId IS NOT NULL GROUP BY ChannelId ORDER BY n DESC, v ASC LIMIT 1)),
voc3 AS (SELECT list_sort(list(DISTINCT ChannelId)) AS l FROM fit WHERE ChannelId IS NOT NULL),
mode4 AS (SELECT max(v) AS mv4 FROM (SELECT PricingStrategy AS v, count(*) AS n FROM fit WHERE PricingStrategy IS NOT NULL GROUP BY PricingStrategy ORDER BY n DESC, CAST(v AS BIGINT) ASC LIMIT 1)),
voc4 AS (SELECT list_sort(list(DISTINCT PricingStrategy)) AS l FROM fit WHERE PricingStrategy IS NOT NULL)
SELECT a.TransactionId, a.ingested_at, CAST(list_concat([CASE WHEN sc.s0 = 0 THEN 0.0 ELSE (coalesce(CAST(a.total_transaction_amount AS DOUBLE), med.m0) - sc.a0) / sc.s0 END, CASE WHEN sc.s1 = 0 THEN 0.0 ELSE (coalesce(CAST(a.avg_transaction_amount AS DOUBLE), med.m1) - sc.a1) / sc.s1 END, CASE WHEN sc.s2 = 0 THEN 0.0 ELSE (coalesce(CAST(a.transaction_count AS DOUBLE), med.m2) - sc.a2) / sc.s2 END, CASE WHEN sc.s3 = 0 THEN 0.0 ELSE (coalesce(CAST(a.std_transaction_amount AS DOUBLE), med.m3) - sc.a3) / sc.s3 END, CASE WHEN sc.s4 = 0 THEN 0.0 ELSE (coalesce(CAST(a.transaction_hour AS DOUBLE), med.m4) - sc.a4) / sc.s4 END, CASE WHEN sc.s5 = 0 THEN 0.0 ELSE (coalesce(CAST(a.transaction_day AS DOUBLE), med.m5) - sc.a5) / sc.s5 END, CASE WHEN sc.s6 = 0 THEN 0.0 ELSE (coalesce(CAST(a.transaction_month AS DOUBLE), med.m6) - sc.a6) / sc.s6 END, CASE WHEN sc.s7 = 0 THEN 0.0 ELSE (coalesce(CAST(a.transaction_year AS DOUBLE), med.m7) - sc.a7) / sc.s7 END], list_transform(coalesce(voc0.l, []), lambda x: CASE WHEN x = coalesce(a.CurrencyCode, mode0.mv0) THEN 1.0 ELSE 0.0 END), list_transform(coalesce(voc1.l, []), lambda x: CASE WHEN x = coalesce(a.CountryCode, mode1.mv1) THEN 1.0 ELSE 0.0 END), list_transform(coalesce(voc2.l, []), lambda x: CASE WHEN x = coalesce(a.ProductCategory, mode2.mv2) THEN 1.0 ELSE 0.0 END), list_transform(coalesce(voc3.l, []), lambda x: CASE WHEN x = coalesce(a.ChannelId, mode3.mv3) THEN 1.0 ELSE 0.0 END), list_transform(coalesce(voc4.l, []), lambda x: CASE WHEN x = coalesce(a.PricingStrategy, mode4.mv4) THEN 1.0 ELSE 0.0 END)) AS DOUBLE[]) AS features
FROM fb a, med, sc, voc0, voc1, voc2, voc3, voc4, mode0, mode1, mode2, mode3, mode4
