-- Records whose 8-byte key is ASCII digits, with both readings, stated in plain SQL (DuckDB dialect).
WITH recs AS (
  SELECT DISTINCT topic, "partition" AS p, "offset" AS o, key FROM order_events
  UNION SELECT DISTINCT topic, "partition", "offset", key FROM quote_events
), digits AS (
  SELECT * FROM recs WHERE octet_length(key) = 8 AND regexp_full_match(hex(key), '(3[0-9]){8}')
)
SELECT topic, p AS "partition", o AS "offset",
       CAST(CASE WHEN ('0x' || hex(key))::UBIGINT >= 9223372036854775808
            THEN ('0x' || hex(key))::UBIGINT::HUGEINT - 18446744073709551616
            ELSE ('0x' || hex(key))::UBIGINT::HUGEINT END AS BIGINT) AS key_long,
       CAST(decode(key) AS BIGINT) AS key_text_value
FROM digits
