-- Seeded 80/20 split keeping class shares: largest-remainder seats, hash order within class.
WITH l AS (
  SELECT model_name, row_id, label,
         CAST(('0x' || substr(md5('42:' || model_name || ':' || CAST(row_id AS VARCHAR)), 1, 15)) AS BIGINT) AS h
  FROM holdout_scores WHERE label IS NOT NULL
), n AS (SELECT count(*) AS n, CAST(ceil(0.2 * count(*)) AS BIGINT) AS t FROM l),
c AS (SELECT label, count(*) AS nc FROM l GROUP BY label),
base AS (
  SELECT c.label, (n.t * c.nc) // n.n AS b, (n.t * c.nc) % n.n AS rem, n.t FROM c, n
), extra AS (
  SELECT label, b, CASE WHEN row_number() OVER (ORDER BY rem DESC, label) <= t - sum(b) OVER () THEN 1 ELSE 0 END AS e
  FROM base
), seats AS (SELECT label, b + e AS seats FROM extra),
r AS (SELECT l.*, row_number() OVER (PARTITION BY label ORDER BY h, model_name, row_id) - 1 AS rn FROM l)
SELECT r.model_name, r.row_id, r.label, CASE WHEN r.rn < seats.seats THEN 'test' ELSE 'train' END AS split
FROM r JOIN seats ON r.label = seats.label
