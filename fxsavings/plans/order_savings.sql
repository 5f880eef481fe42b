-- Order savings, stated in plain SQL over the raw topic archives (DuckDB dialect).
-- Independent statement of what order_savings computes: decode both topics,
-- build rate validity intervals from the changelog, convert quotes at the rate
-- in force at their time, pair orders and quotes of one key within 30 s, and
-- round the double saving half away from zero from its shortest text.
WITH orders_raw AS (
  SELECT DISTINCT key, value, "partition" AS p, "offset" AS o, "timestamp" AS ts FROM order_events
), quotes_raw AS (
  SELECT DISTINCT key, value, "partition" AS p, "offset" AS o, "timestamp" AS ts FROM quote_events
), records AS (
  SELECT 'o' AS side, * FROM orders_raw UNION ALL SELECT 'q' AS side, * FROM quotes_raw
), parsed AS (
  SELECT side, p, o, ts, key, value, decode(value) AS s,
         CASE WHEN key IS NOT NULL AND octet_length(key) = 8 THEN
           CAST(CASE WHEN ('0x' || hex(key))::UBIGINT >= 9223372036854775808
                     THEN ('0x' || hex(key))::UBIGINT::HUGEINT - 18446744073709551616
                     ELSE ('0x' || hex(key))::UBIGINT::HUGEINT END AS BIGINT)
         END AS k
  FROM records
), typed AS (
  SELECT *,
         json_type(s, '$.orderId') AS t_id, json_type(s, '$.providerCode') AS t_pc,
         json_type(s, '$.amount') AS t_am, json_type(s, '$.currency') AS t_cu
  FROM parsed
  WHERE key IS NOT NULL AND octet_length(key) = 8
    AND value IS NOT NULL AND octet_length(value) > 0
    AND json_valid(s) AND json_type(s) = 'OBJECT'
), decoded AS (
  SELECT side, p, o, ts, k,
         TRY_CAST(json_extract_string(s, '$.orderId') AS BIGINT) AS orderId,
         json_extract_string(s, '$.providerCode') AS providerCode,
         TRY_CAST(json_extract_string(s, '$.amount') AS DOUBLE) AS amount,
         json_extract_string(s, '$.currency') AS currency
  FROM typed
  WHERE len(list_filter(json_keys(s), lambda x: x NOT IN ('orderId', 'providerCode', 'amount', 'currency'))) = 0
    AND (t_id IS NULL OR t_id IN ('NULL', 'BIGINT', 'UBIGINT')
         OR (t_id = 'VARCHAR' AND TRY_CAST(json_extract_string(s, '$.orderId') AS BIGINT) IS NOT NULL))
    AND (t_am IS NULL OR t_am IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
         OR (t_am = 'VARCHAR' AND TRY_CAST(json_extract_string(s, '$.amount') AS DOUBLE) IS NOT NULL))
    AND (t_pc IS NULL OR t_pc IN ('NULL', 'VARCHAR'))
    AND (t_cu IS NULL OR t_cu IN ('NULL', 'VARCHAR'))
), rate_raw AS (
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
    AND (is_delete OR (json_valid(vs) AND json_type(vs, '$.RATE') = 'VARCHAR'))
), intervals AS (
  SELECT f, t, rate_text, is_delete, ts AS valid_from,
         lead(ts) OVER (PARTITION BY f, t ORDER BY o, p) AS valid_to
  FROM rate_changes
), quotes_eur AS (
  SELECT q.k, q.ts,
         q.amount * CAST(regexp_replace(i.rate_text, '^\s+|\s+$', '', 'g') AS DOUBLE) AS amount_eur
  FROM decoded q JOIN intervals i
    ON q.side = 'q' AND NOT i.is_delete AND i.f = q.currency AND i.t = 'EUR'
   AND i.valid_from <= q.ts AND (i.valid_to IS NULL OR q.ts < i.valid_to)
  WHERE q.amount IS NOT NULL
    AND regexp_full_match(regexp_replace(i.rate_text, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
), pairs AS (
  SELECT o.k AS key, o.orderId, o.providerCode, o.amount - q.amount_eur AS saving
  FROM decoded o JOIN quotes_eur q
    ON o.side = 'o' AND o.k = q.k
   AND abs(epoch_ms(q.ts) - epoch_ms(o.ts)) <= 30000
  WHERE o.amount IS NOT NULL
)
SELECT key, orderId, providerCode,
       CAST(round(CAST(CAST(saving AS VARCHAR) AS DECIMAL(38,20)), 2) AS DECIMAL(38,2)) AS savingAmount
FROM pairs
WHERE isfinite(saving)
