-- Records more than 61 s older than the newest earlier record of their partition, stated in plain SQL (DuckDB dialect).

WITH recs AS (
  SELECT DISTINCT topic, "partition" AS p, "offset" AS o, "timestamp" AS ts FROM order_events
  UNION SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM quote_events
), prev AS (
  SELECT *, max(epoch_ms(ts)) OVER (PARTITION BY topic, p ORDER BY o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM recs
)
SELECT topic, p AS "partition", o AS "offset", ts, newest - epoch_ms(ts) AS lag_ms
FROM prev WHERE newest - epoch_ms(ts) > 61000
