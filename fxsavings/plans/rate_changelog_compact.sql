-- The rate topic reduced to its latest record per key bytes, stated in plain SQL (DuckDB dialect).
WITH recs AS (SELECT DISTINCT * FROM rate_changelog WHERE key IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) AS rn FROM recs)
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM ranked WHERE rn = 1
