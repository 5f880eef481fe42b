-- Rates in force at 2026-03-15 12:00 UTC for every pair, stated in plain SQL (DuckDB dialect).
WITH rate_raw AS (
  SELECT DISTINCT "partition" AS p, "offset" AS o, "timestamp" AS ts,
         decode(key) AS ks, decode(value) AS vs, value IS NULL AS is_delete
  FROM rate_changelog
  WHERE key IS NOT NULL
), rate_changes AS (
  SELECT p, o, ts, is_delete,
         json_extract_string(ks, '$.FROM_CURRENCY') AS f,
         json_extract_string(ks, '$.TO_CURRENCY') AS t,
         json_extract_string(vs, '$.RATE') AS rate_text
  FROM rate_raw
  WHERE json_valid(ks) AND json_type(ks, '$.FROM_CURRENCY') = 'VARCHAR' AND json_type(ks, '$.TO_CURRENCY') = 'VARCHAR'
    AND (is_delete OR (json_valid(vs) AND json_type(vs, '$.RATE') = 'VARCHAR'
                       AND json_type(vs, '$.FROM_CURRENCY') = 'VARCHAR' AND json_type(vs, '$.TO_CURRENCY') = 'VARCHAR'))
), intervals AS (
  SELECT p, o, f, t, rate_text, is_delete, ts AS valid_from,
         lead(ts) OVER (PARTITION BY f, t ORDER BY o, p) AS valid_to
  FROM rate_changes
)
SELECT f AS FROM_CURRENCY, t AS TO_CURRENCY, rate_text AS RATE, valid_from
FROM intervals
WHERE NOT is_delete AND valid_from <= TIMESTAMPTZ '2026-03-15 12:00:00+00'
  AND (valid_to IS NULL OR TIMESTAMPTZ '2026-03-15 12:00:00+00' < valid_to)
