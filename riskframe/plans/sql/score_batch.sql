-- Valid requests scored with the scorecard: logistic of the weighted, centred and scaled fields.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, received_at, body FROM score_requests ORDER BY request_id),
j AS (
  SELECT request_id, received_at,
         CASE WHEN json_valid(regexp_replace(body, '^\s+|\s+$', '', 'g'))
               AND json_type(regexp_replace(body, '^\s+|\s+$', '', 'g')) = 'OBJECT'
              THEN regexp_replace(body, '^\s+|\s+$', '', 'g') END AS js
  FROM r
), t AS (
  SELECT request_id, received_at, js,
         json_type(js, '$.CustomerId') AS t1, json_extract_string(js, '$.CustomerId') AS s1,
         json_type(js, '$.TotalTransactionAmount') AS t2, json_extract_string(js, '$.TotalTransactionAmount') AS s2,
         json_type(js, '$.AvgTransactionAmount') AS t3, json_extract_string(js, '$.AvgTransactionAmount') AS s3,
         json_type(js, '$.TransactionCount') AS t4, json_extract_string(js, '$.TransactionCount') AS s4,
         json_type(js, '$.TransactionStdAmount') AS t5, json_extract_string(js, '$.TransactionStdAmount') AS s5,
         json_type(js, '$.TransactionHour') AS t6, json_extract_string(js, '$.TransactionHour') AS s6,
         json_type(js, '$.TransactionDay') AS t7, json_extract_string(js, '$.TransactionDay') AS s7,
         json_type(js, '$.TransactionMonth') AS t8, json_extract_string(js, '$.TransactionMonth') AS s8,
         json_type(js, '$.TransactionYear') AS t9, json_extract_string(js, '$.TransactionYear') AS s9
  FROM j
), v AS (
  SELECT request_id, received_at, js,
    CASE WHEN t1 IN ('BIGINT','UBIGINT') THEN TRY_CAST(s1 AS BIGINT) WHEN t1 = 'DOUBLE' AND TRY_CAST(s1 AS DOUBLE) = floor(TRY_CAST(s1 AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s1 AS DOUBLE) AS BIGINT) WHEN t1 = 'VARCHAR' AND regexp_full_match(s1, '[+-]?[0-9]+') THEN TRY_CAST(s1 AS BIGINT) END AS CustomerId,
    CASE WHEN t2 IN ('BIGINT','UBIGINT','DOUBLE') THEN TRY_CAST(s2 AS DOUBLE) WHEN t2 = 'VARCHAR' AND regexp_full_match(s2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(s2 AS DOUBLE) END AS TotalTransactionAmount,
    CASE WHEN t3 IN ('BIGINT','UBIGINT','DOUBLE') THEN TRY_CAST(s3 AS DOUBLE) WHEN t3 = 'VARCHAR' AND regexp_full_match(s3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(s3 AS DOUBLE) END AS AvgTransactionAmount,
    CASE WHEN t4 IN ('BIGINT','UBIGINT') THEN TRY_CAST(s4 AS BIGINT) WHEN t4 = 'DOUBLE' AND TRY_CAST(s4 AS DOUBLE) = floor(TRY_CAST(s4 AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s4 AS DOUBLE) AS BIGINT) WHEN t4 = 'VARCHAR' AND regexp_full_match(s4, '[+-]?[0-9]+') THEN TRY_CAST(s4 AS BIGINT) END AS TransactionCount,
    CASE WHEN t5 IN ('BIGINT','UBIGINT','DOUBLE') THEN TRY_CAST(s5 AS DOUBLE) WHEN t5 = 'VARCHAR' AND regexp_full_match(s5, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(s5 AS DOUBLE) END AS TransactionStdAmount,
    CASE WHEN t6 IN ('BIGINT','UBIGINT') THEN TRY_CAST(s6 AS BIGINT) WHEN t6 = 'DOUBLE' AND TRY_CAST(s6 AS DOUBLE) = floor(TRY_CAST(s6 AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s6 AS DOUBLE) AS BIGINT) WHEN t6 = 'VARCHAR' AND regexp_full_match(s6, '[+-]?[0-9]+') THEN TRY_CAST(s6 AS BIGINT) END AS TransactionHour,
    CASE WHEN t7 IN ('BIGINT','UBIGINT') THEN TRY_CAST(s7 AS BIGINT) WHEN t7 = 'DOUBLE' AND TRY_CAST(s7 AS DOUBLE) = floor(TRY_CAST(s7 AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s7 AS DOUBLE) AS BIGINT) WHEN t7 = 'VARCHAR' AND regexp_full_match(s7, '[+-]?[0-9]+') THEN TRY_CAST(s7 AS BIGINT) END AS TransactionDay,
    CASE WHEN t8 IN ('BIGINT','UBIGINT') THEN TRY_CAST(s8 AS BIGINT) WHEN t8 = 'DOUBLE' AND TRY_CAST(s8 AS DOUBLE) = floor(TRY_CAST(s8 AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s8 AS DOUBLE) AS BIGINT) WHEN t8 = 'VARCHAR' AND regexp_full_match(s8, '[+-]?[0-9]+') THEN TRY_CAST(s8 AS BIGINT) END AS TransactionMonth,
    CASE WHEN t9 IN ('BIGINT','UBIGINT') THEN TRY_CAST(s9 AS BIGINT) WHEN t9 = 'DOUBLE' AND TRY_CAST(s9 AS DOUBLE) = floor(TRY_CAST(s9 AS DOUBLE)) THEN TRY_CAST(TRY_CAST(s9 AS DOUBLE) AS BIGINT) WHEN t9 = 'VARCHAR' AND regexp_full_match(s9, '[+-]?[0-9]+') THEN TRY_CAST(s9 AS BIGINT) END AS TransactionYear,
    t1, t2, t3, t4, t5, t6, t7, t8, t9
  FROM t
), e AS (
  SELECT *, CASE WHEN js IS NULL THEN ['body'] ELSE list_filter([
      CASE WHEN AvgTransactionAmount IS NULL THEN 'AvgTransactionAmount' END,
      CASE WHEN CustomerId IS NULL THEN 'CustomerId' END,
      CASE WHEN TotalTransactionAmount IS NULL THEN 'TotalTransactionAmount' END,
      CASE WHEN TransactionCount IS NULL THEN 'TransactionCount' END,
      CASE WHEN TransactionDay IS NULL AND coalesce(t7, 'NULL') <> 'NULL' THEN 'TransactionDay' END,
      CASE WHEN TransactionHour IS NULL AND coalesce(t6, 'NULL') <> 'NULL' THEN 'TransactionHour' END,
      CASE WHEN TransactionMonth IS NULL AND coalesce(t8, 'NULL') <> 'NULL' THEN 'TransactionMonth' END,
      CASE WHEN TransactionStdAmount IS NULL THEN 'TransactionStdAmount' END,
      CASE WHEN TransactionYear IS NULL AND coalesce(t9, 'NULL') <> 'NULL' THEN 'TransactionYear' END], lambda x: x IS NOT NULL) END AS errors
  FROM v
)
, ok AS (SELECT * FROM e WHERE len(errors) = 0),
z AS (
  SELECT ok.request_id, ok.CustomerId,
         sum(CASE WHEN sc.feature = '__intercept__' THEN sc.weight
                  WHEN sc.scale = 0 THEN 0.0
                  ELSE coalesce(sc.weight * (CASE sc.feature
                        WHEN 'CustomerId' THEN CAST(ok.CustomerId AS DOUBLE)
                        WHEN 'TotalTransactionAmount' THEN ok.TotalTransactionAmount
                        WHEN 'AvgTransactionAmount' THEN ok.AvgTransactionAmount
                        WHEN 'TransactionCount' THEN CAST(ok.TransactionCount AS DOUBLE)
                        WHEN 'TransactionStdAmount' THEN ok.TransactionStdAmount
                        WHEN 'TransactionHour' THEN CAST(ok.TransactionHour AS DOUBLE)
                        WHEN 'TransactionDay' THEN CAST(ok.TransactionDay AS DOUBLE)
                        WHEN 'TransactionMonth' THEN CAST(ok.TransactionMonth AS DOUBLE)
                        WHEN 'TransactionYear' THEN CAST(ok.TransactionYear AS DOUBLE) END - sc.center) / sc.scale, 0.0) END) AS z
  FROM ok, scorecard sc GROUP BY ok.request_id, ok.CustomerId
)
SELECT request_id, CustomerId, 1.0 / (1.0 + exp(-z)) AS risk_probability,
       CAST(CASE WHEN 1.0 / (1.0 + exp(-z)) > 0.5 THEN 1 ELSE 0 END AS INT) AS risk_label
FROM z
