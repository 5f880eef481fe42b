-- Eight-byte record keys read as big-endian longs, stated in plain SQL (DuckDB dialect).
WITH recs AS (
  SELECT DISTINCT topic, "partition" AS p, "offset" AS o, key FROM order_events
  UNION SELECT DISTINCT topic, "partition", "offset", key FROM quote_events
)
SELECT topic, p AS "partition", o AS "offset",
       CASE WHEN key IS NOT NULL THEN CAST(CASE WHEN ('0x' || hex(key))::UBIGINT >= 9223372036854775808
            THEN ('0x' || hex(key))::UBIGINT::HUGEINT - 18446744073709551616
            ELSE ('0x' || hex(key))::UBIGINT::HUGEINT END AS BIGINT) END AS key_long
FROM recs WHERE key IS NULL OR octet_length(key) = 8
