-- Keyed text lines split at their first comma into topic records, stated in plain SQL (DuckDB dialect).

WITH lines AS (SELECT DISTINCT path, line_number, value FROM producer_lines)
SELECT path, line_number, regexp_extract(path, '([^/]+)\.txt$', 1) AS topic,
       encode(substr(value, 1, strpos(value, ',') - 1)) AS key,
       encode(substr(value, strpos(value, ',') + 1)) AS value
FROM lines WHERE strpos(value, ',') > 0
