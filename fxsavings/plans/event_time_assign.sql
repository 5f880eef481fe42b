-- Every order and quote record with its time truncated to the millisecond, stated in plain SQL (DuckDB dialect).
SELECT DISTINCT topic, "partition", "offset", date_trunc('millisecond', "timestamp") AS event_time
FROM (SELECT * FROM order_events UNION ALL SELECT * FROM quote_events)
