-- Decoded records whose record key and payload orderId differ, stated in plain SQL (DuckDB dialect).
WITH raw AS (
  SELECT DISTINCT topic, key, value, "partition" AS p, "offset" AS o, "timestamp" AS ts FROM (SELECT * FROM order_events UNION ALL SELECT * FROM quote_events)
), parsed AS (
  SELECT *, decode(value) AS s,
         CASE WHEN key IS NOT NULL AND octet_length(key) = 8 THEN
           CAST(CASE WHEN ('0x' || hex(key))::UBIGINT >= 9223372036854775808
                     THEN ('0x' || hex(key))::UBIGINT::HUGEINT - 18446744073709551616
                     ELSE ('0x' || hex(key))::UBIGINT::HUGEINT END AS BIGINT)
         END AS k
  FROM raw
), typed AS (
  SELECT *,
         value IS NULL OR coalesce(CASE WHEN json_valid(s) THEN json_type(s) = 'NULL' END, false) AS null_value,
         coalesce(CASE WHEN json_valid(s) THEN json_type(s) = 'OBJECT' END, false) AS is_object
  FROM parsed
), typed_fields AS (
  SELECT *,
         CASE WHEN is_object THEN json_type(s, '$.orderId') END AS t_id,
         CASE WHEN is_object THEN json_type(s, '$.providerCode') END AS t_pc,
         CASE WHEN is_object THEN json_type(s, '$.amount') END AS t_am,
         CASE WHEN is_object THEN json_type(s, '$.currency') END AS t_cu
  FROM typed
), checked AS (
  SELECT *,
         CASE
           WHEN key IS NOT NULL AND octet_length(key) <> 8 THEN 'key_length'
           WHEN null_value THEN NULL
           WHEN octet_length(value) = 0 THEN 'empty_value'
           WHEN NOT is_object THEN 'malformed_json'
           WHEN len(list_filter(CASE WHEN is_object THEN json_keys(s) END, lambda x: x NOT IN ('orderId', 'providerCode', 'amount', 'currency'))) > 0 THEN 'unknown_field'
           WHEN NOT (
                (t_id IS NULL OR t_id = 'NULL'
                 OR (t_id IN ('BIGINT', 'UBIGINT', 'VARCHAR') AND TRY_CAST(json_extract_string(s, '$.orderId') AS BIGINT) IS NOT NULL))
            AND (t_am IS NULL OR t_am IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                 OR (t_am = 'VARCHAR' AND TRY_CAST(json_extract_string(s, '$.amount') AS DOUBLE) IS NOT NULL))
            AND (t_pc IS NULL OR t_pc IN ('NULL', 'VARCHAR'))
            AND (t_cu IS NULL OR t_cu IN ('NULL', 'VARCHAR'))) THEN 'bad_type'
         END AS reason
  FROM typed_fields
), decoded AS (
  SELECT topic, p, o, ts, k, null_value,
         CASE WHEN is_object THEN TRY_CAST(json_extract_string(s, '$.orderId') AS BIGINT) END AS orderId,
         CASE WHEN is_object THEN json_extract_string(s, '$.providerCode') END AS providerCode,
         CASE WHEN is_object THEN TRY_CAST(json_extract_string(s, '$.amount') AS DOUBLE) END AS amount,
         CASE WHEN is_object THEN json_extract_string(s, '$.currency') END AS currency
  FROM checked
  WHERE reason IS NULL
),
rate_raw AS (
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
), num AS (
  SELECT *, regexp_replace(rate_text, '^\s+|\s+$', '', 'g') AS rate_trim FROM intervals WHERE NOT is_delete
), quotes_eur AS (
  SELECT q.p, q.o, q.ts, q.k, q.orderId, q.providerCode, q.amount, q.currency,
         i.rate_text, i.valid_from, i.p AS rp, i.o AS ro,
         CASE WHEN regexp_full_match(i.rate_trim, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(i.rate_trim AS DOUBLE) END AS rate
  FROM decoded q JOIN num i
    ON q.topic = 'provider-codes' AND NOT q.null_value AND q.k IS NOT NULL
   AND i.f = q.currency AND i.t = 'EUR'
   AND i.valid_from <= q.ts AND (i.valid_to IS NULL OR q.ts < i.valid_to)
), good_quotes AS (
  SELECT * FROM quotes_eur WHERE rate IS NOT NULL AND amount IS NOT NULL
), orders_ok AS (
  SELECT * FROM decoded WHERE topic = 'orders' AND NOT null_value AND k IS NOT NULL
), pairs AS (
  SELECT o.k AS key, o.p AS op, o.o AS oo, o.ts AS ots, o.orderId, o.providerCode,
         q.p AS qp, q.o AS qo, q.ts AS qts, q.currency AS qcur, q.providerCode AS qprov,
         o.amount - q.amount * q.rate AS saving
  FROM orders_ok o JOIN good_quotes q
    ON o.k = q.k AND abs(epoch_ms(q.ts) - epoch_ms(o.ts)) <= 30000
  WHERE o.amount IS NOT NULL
), savings AS (
  SELECT *, CAST(round(CAST(CAST(saving AS VARCHAR) AS DECIMAL(38,20)), 2) AS DECIMAL(38,2)) AS savingAmount,
         greatest(ots, qts) AS pair_ts
  FROM pairs WHERE isfinite(saving)
)
SELECT topic, p AS "partition", o AS "offset", k AS key, orderId
FROM decoded
WHERE NOT (k IS NOT NULL AND orderId IS NOT NULL AND k = orderId)
