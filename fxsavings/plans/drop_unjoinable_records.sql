-- Decoded orders and quotes with a non-null key and value, stated in plain SQL (DuckDB dialect).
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
)
SELECT topic, p AS "partition", o AS "offset", ts, k AS key, orderId, providerCode, amount, currency
FROM decoded WHERE k IS NOT NULL AND NOT null_value
