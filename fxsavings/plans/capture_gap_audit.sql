-- Newest rate-table row per pair against the changelog's current rate, stated in plain SQL (DuckDB dialect).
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
, table_side AS (
  SELECT FROM_CURRENCY AS f, TO_CURRENCY AS t, arg_max(RATE, (LAST_UPDATE, ID)) AS table_rate FROM exchange_rate GROUP BY 1, 2
), log_side AS (
  SELECT f, t, arg_max(rate_text, (o, p)) AS rate_text, arg_max(is_delete, (o, p)) AS deleted FROM rate_changes GROUP BY 1, 2
), current AS (SELECT f, t, rate_text AS changelog_rate FROM log_side WHERE NOT deleted)
SELECT coalesce(a.f, b.f) AS FROM_CURRENCY, coalesce(a.t, b.t) AS TO_CURRENCY, a.table_rate, b.changelog_rate,
       CASE WHEN a.table_rate IS NULL THEN 'missing_in_table' WHEN b.changelog_rate IS NULL THEN 'missing_in_changelog'
            WHEN a.table_rate = b.changelog_rate THEN 'match' ELSE 'differs' END AS status
FROM table_side a FULL OUTER JOIN current b ON a.f = b.f AND a.t = b.t
