-- Zero-based codes of history station names in code-point order.
WITH codes AS (SELECT station_name, CAST(row_number() OVER (ORDER BY station_name COLLATE C) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT station_name FROM aqi_history))
SELECT * FROM codes
