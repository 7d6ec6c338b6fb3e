-- Every export record as 11 text fields: split at commas outside quotes, unquoted, missing tokens as null.
WITH r AS (
  SELECT file_id, line_no, text,
         regexp_extract_all(text, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS parts
  FROM csv_lines WHERE line_no > 0 AND text <> ''
)
SELECT file_id, line_no,
       CASE WHEN regexp_replace(CASE WHEN parts[1] IS NULL THEN NULL WHEN length(parts[1]) >= 2 AND starts_with(parts[1], '"') AND suffix(parts[1], '"') THEN replace(substr(parts[1], 2, length(parts[1]) - 2), '""', '"') ELSE parts[1] END, '^\s+|\s+$', '', 'g') IN ('NA', 'null', 'None', 'N/A', 'NaN', '#N/A', 'n/a', '<NA>', '-NaN', '') THEN NULL ELSE CASE WHEN parts[1] IS NULL THEN NULL WHEN length(parts[1]) >= 2 AND starts_with(parts[1], '"') AND suffix(parts[1], '"') THEN replace(substr(parts[1], 2, length(parts[1]) - 2), '""', '"') ELSE parts[1] END END AS TransactionId,
       CASE WHEN regexp_replace(CASE WHEN parts[2] IS NULL THEN NULL WHEN length(parts[2]) >= 2 AND starts_with(parts[2], '"') AND suffix(parts[2], '"') THEN replace(substr(parts[2], 2, length(parts[2]) - 2), '""', '"') ELSE parts[2] END, '^\s+|\s+$', '', 'g') IN ('NA', 'null', 'None', 'N/A', 'NaN', '#N/A', 'n/a', '<NA>', '-NaN', '') THEN NULL ELSE CASE WHEN parts[2] IS NULL THEN NULL WHEN length(parts[2]) >= 2 AND starts_with(parts[2], '"') AND suffix(parts[2], '"') THEN replace(substr(parts[2], 2, length(parts[2]) - 2), '""', '"') ELSE parts[2] END END AS CustomerId,
       CASE WHEN regexp_replace(CASE WHEN parts[3] IS NULL THEN NULL WHEN length(parts[3]) >= 2 AND starts_with(parts[3], '"') AND suffix(parts[3], '"') THEN replace(substr(parts[3], 2, length(parts[3]) - 2), '""', '"') ELSE parts[3] END, '^\s+|\s+$', '', 'g') IN ('NA', 'null', 'None', 'N/A', 'NaN', '#N/A', 'n/a', '<NA>', '-NaN', '') THEN NULL ELSE CASE WHEN parts[3] IS NULL THEN NULL WHEN length(parts[3]) >= 2 AND starts_with(parts[3], '"') AND suffix(parts[3], '"') THEN replace(substr(parts[3], 2, length(parts[3]) - 2), '""', '"') ELSE parts[3] END END AS Amount,
       CASE WHEN regexp_replace(CASE WHEN parts[4] IS NULL THEN NULL WHEN length(parts[4]) >= 2 AND starts_with(parts[4], '"') AND suffix(parts[4], '"') THEN replace(substr(parts[4], 2, length(parts[4]) - 2), '""', '"') ELSE parts[4] END, '^\s+|\s+$', '', 'g') IN ('NA', 'null', 'None', 'N/A', 'NaN', '#N/A', 'n/a', '<NA>', '-NaN', '') THEN NULL ELSE CASE WHEN parts[4] IS NULL THEN NULL WHEN length(parts[4]) >= 2 AND starts_with(parts[4], '"') AND suffix(parts[4], '"') THEN replace(substr(parts[4], 2, length(parts[4]) - 2), '""', '"') ELSE parts[4] END END AS Value,
       CASE WHEN regexp_replace(CASE WHEN parts[5] IS NULL THEN NULL WHEN length(parts[5]) >= 2 AND starts_with(parts[5], '"') AND suffix(parts[5], '"') THEN replace(substr(parts[5], 2, length(parts[5]) - 2), '""', '"') ELSE parts[5] END, '^\s+|\s+$', '', 'g') IN ('NA', 'null', 'None', 'N/A', 'NaN', '#N/A', 'n/a', '<NA>', '-NaN', '') THEN NULL ELSE CASE WHEN parts[5] IS NULL THEN NULL WHEN length(parts[5]) >= 2 AND starts_with(parts[5], '"') AND suffix(parts[5], '"') THEN replace(substr(parts[5], 2, length(parts[5]) - 2), '""', '"') ELSE parts[5] END END AS TransactionStartTime,
       CASE WHEN regexp_replace(CASE WHEN parts[6] IS NULL THEN NULL WHEN length(parts[6]) >= 2 AND starts_with(parts[6], '"') AND suffix(parts[6], '"') THEN replace(substr(parts[6], 2, length(parts[6]) - 2), '""', '"') ELSE parts[6] END, '^\s+|\s+$', '', 'g') IN ('NA', 'null', 'None', 'N/A', 'NaN', '#N/A', 'n/a', '<NA>', '-NaN', '') THEN NULL ELSE CASE WHEN parts[6] IS NULL THEN NULL WHEN length(parts[6]) >= 2 AND starts_with(parts[6], '"') AND suffix(parts[6], '"') THEN replace(substr(parts[6], 2, length(parts[6]) - 2), '""', '"') ELSE parts[6] END END AS CurrencyCode,
       CASE WHEN regexp_replace(CASE WHEN parts[7] IS NULL THEN NULL WHEN length(parts[7]) >= 2 AND starts_with(parts[7], '"') AND suffix(parts[7], '"') THEN replace(substr(parts[7], 2, length(parts[7]) - 2), '""', '"') ELSE parts[7] END, '^\s+|\s+$', '', 'g') IN ('NA', 'null', 'None', 'N/A', 'NaN', '#N/A', 'n/a', '<NA>', '-NaN', '') THEN NULL ELSE CASE WHEN parts[7] IS NULL THEN NULL WHEN length(parts[7]) >= 2 AND starts_with(parts[7], '"') AND suffix(parts[7], '"') THEN replace(substr(parts[7], 2, length(parts[7]) - 2), '""', '"') ELSE parts[7] END END AS CountryCode,
       CASE WHEN regexp_replace(CASE WHEN parts[8] IS NULL THEN NULL WHEN length(parts[8]) >= 2 AND starts_with(parts[8], '"') AND suffix(parts[8], '"') THEN replace(substr(parts[8], 2, length(parts[8]) - 2), '""', '"') ELSE parts[8] END, '^\s+|\s+$', '', 'g') IN ('NA', 'null', 'None', 'N/A', 'NaN', '#N/A', 'n/a', '<NA>', '-NaN', '') THEN NULL ELSE CASE WHEN parts[8] IS NULL THEN NULL WHEN length(parts[8]) >= 2 AND starts_with(parts[8], '"') AND suffix(parts[8], '"') THEN replace(substr(parts[8], 2, length(parts[8]) - 2), '""', '"') ELSE parts[8] END END AS ProviderId,
       CASE WHEN regexp_replace(CASE WHEN parts[9] IS NULL THEN NULL WHEN length(parts[9]) >= 2 AND starts_with(parts[9], '"') AND suffix(parts[9], '"') THEN replace(substr(parts[9], 2, length(parts[9]) - 2), '""', '"') ELSE parts[9] END, '^\s+|\s+$', '', 'g') IN ('NA', 'null', 'None', 'N/A', 'NaN', '#N/A', 'n/a', '<NA>', '-NaN', '') THEN NULL ELSE CASE WHEN parts[9] IS NULL THEN NULL WHEN length(parts[9]) >= 2 AND starts_with(parts[9], '"') AND suffix(parts[9], '"') THEN replace(substr(parts[9], 2, length(parts[9]) - 2), '""', '"') ELSE parts[9] END END AS ProductCategory,
       CASE WHEN regexp_replace(CASE WHEN parts[10] IS NULL THEN NULL WHEN length(parts[10]) >= 2 AND starts_with(parts[10], '"') AND suffix(parts[10], '"') THEN replace(substr(parts[10], 2, length(parts[10]) - 2), '""', '"') ELSE parts[10] END, '^\s+|\s+$', '', 'g') IN ('NA', 'null', 'None', 'N/A', 'NaN', '#N/A', 'n/a', '<NA>', '-NaN', '') THEN NULL ELSE CASE WHEN parts[10] IS NULL THEN NULL WHEN length(parts[10]) >= 2 AND starts_with(parts[10], '"') AND suffix(parts[10], '"') THEN replace(substr(parts[10], 2, length(parts[10]) - 2), '""', '"') ELSE parts[10] END END AS ChannelId,
       CASE WHEN regexp_replace(CASE WHEN parts[11] IS NULL THEN NULL WHEN length(parts[11]) >= 2 AND starts_with(parts[11], '"') AND suffix(parts[11], '"') THEN replace(substr(parts[11], 2, length(parts[11]) - 2), '""', '"') ELSE parts[11] END, '^\s+|\s+$', '', 'g') IN ('NA', 'null', 'None', 'N/A', 'NaN', '#N/A', 'n/a', '<NA>', '-NaN', '') THEN NULL ELSE CASE WHEN parts[11] IS NULL THEN NULL WHEN length(parts[11]) >= 2 AND starts_with(parts[11], '"') AND suffix(parts[11], '"') THEN replace(substr(parts[11], 2, length(parts[11]) - 2), '""', '"') ELSE parts[11] END END AS PricingStrategy
FROM r WHERE len(parts) <= 11
