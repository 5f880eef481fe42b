-- Relative change between consecutive usable rates per pair, stated in plain SQL (DuckDB dialect).
WITH raw AS (
  SELECT DISTINCT "partition" AS p, "offset" AS o, "timestamp" AS ts,
         decode(key) AS ks, decode(value) AS vs, value IS NULL AS is_delete
  FROM rate_changelog
  WHERE key IS NOT NULL
), changes AS (
  SELECT p, o, ts, is_delete,
         json_extract_string(ks, '$.FROM_CURRENCY') AS f,
         json_extract_string(ks, '$.TO_CURRENCY') AS t,
         json_extract_string(vs, '$.RATE') AS rate_text
  FROM raw
  WHERE json_valid(ks) AND json_type(ks, '$.FROM_CURRENCY') = 'VARCHAR' AND json_type(ks, '$.TO_CURRENCY') = 'VARCHAR'
    AND (is_delete OR (json_valid(vs) AND json_type(vs, '$.RATE') = 'VARCHAR'
                       AND json_type(vs, '$.FROM_CURRENCY') = 'VARCHAR' AND json_type(vs, '$.TO_CURRENCY') = 'VARCHAR'))
), intervals AS (
  SELECT p, o, f, t, rate_text, is_delete, ts AS valid_from,
         lead(ts) OVER (PARTITION BY f, t ORDER BY o, p) AS valid_to
  FROM changes
), usable AS (
  SELECT *, CAST(regexp_replace(rate_text, '^\s+|\s+$', '', 'g') AS DOUBLE) AS rate
  FROM intervals
  WHERE NOT is_delete AND regexp_full_match(regexp_replace(rate_text, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    AND CAST(regexp_replace(rate_text, '^\s+|\s+$', '', 'g') AS DOUBLE) <> 0
), seq AS (
  SELECT *, lag(rate) OVER (PARTITION BY f, t ORDER BY o, p) AS prev_rate,
         lag(valid_from) OVER (PARTITION BY f, t ORDER BY o, p) AS prev_ts
  FROM usable
)
SELECT f AS FROM_CURRENCY, t AS TO_CURRENCY, o AS "offset", valid_from AS ts, prev_ts, prev_rate, rate, rate / prev_rate - 1 AS change
FROM seq WHERE prev_rate IS NOT NULL
