-- Kaplan-Meier estimate of how many days customers stay silent between active days.
WITH t AS (SELECT CustomerId, regexp_replace(TransactionStartTime, '^\s+|\s+$', '', 'g') AS s FROM transactions),
d AS (
  SELECT DISTINCT CustomerId, TRY_CAST(substr(s, 1, 10) AS DATE) AS day
  FROM t
  WHERE CustomerId IS NOT NULL
    AND regexp_matches(s, '^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(?:Z|[+-]\d{2}:\d{2})?)?$')
    AND coalesce(TRY_CAST(nullif(substr(s, 12, 2), '') AS INT), 0) <= 23
    AND coalesce(TRY_CAST(nullif(substr(s, 15, 2), '') AS INT), 0) <= 59
    AND coalesce(TRY_CAST(nullif(substr(s, 18, 2), '') AS INT), 0) <= 59
    AND TRY_CAST(substr(s, 1, 10) AS DATE) >= DATE '2025-10-01'
), n AS (
  SELECT day, lead(day) OVER (PARTITION BY CustomerId ORDER BY day) AS following, max(day) OVER () AS latest FROM d
), silences AS (
  SELECT coalesce(following, latest) - day AS days, following IS NOT NULL AS ended FROM n
), lengths AS (SELECT DISTINCT days FROM silences WHERE days > 0),
risk AS (
  SELECT l.days, count(*) AS at_risk, count(*) FILTER (s.ended AND s.days = l.days) AS returned
  FROM lengths l JOIN silences s ON s.days >= l.days GROUP BY l.days
)
SELECT CAST(days AS BIGINT) AS days, CAST(at_risk AS BIGINT) AS at_risk, CAST(returned AS BIGINT) AS returned,
       product(1 - returned / at_risk) OVER (ORDER BY days) AS still_silent
FROM risk
