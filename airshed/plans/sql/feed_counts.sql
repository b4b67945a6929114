-- Raw row count per feed.
SELECT 'aqi' AS feed, CAST(count(*) AS BIGINT) AS raw_records FROM aqi_readings
UNION ALL SELECT 'weather', CAST(count(*) AS BIGINT) FROM weather_readings
UNION ALL SELECT 'traffic', CAST(count(*) AS BIGINT) FROM traffic_readings
UNION ALL SELECT 'uv', CAST(count(*) AS BIGINT) FROM uv_readings
