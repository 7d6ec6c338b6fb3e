-- Three class-balanced folds: hash-order position within class, modulo 3.
WITH l AS (
  SELECT model_name, row_id, label,
         CAST(('0x' || substr(md5('42:' || model_name || ':' || CAST(row_id AS VARCHAR)), 1, 15)) AS BIGINT) AS h
  FROM holdout_scores WHERE label IS NOT NULL
)
SELECT model_name, row_id, label,
       CAST((row_number() OVER (PARTITION BY label ORDER BY h, model_name, row_id) - 1) % 3 AS INT) AS fold
FROM l
