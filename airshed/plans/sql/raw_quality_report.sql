-- Rows failing each cleaning check per feed.
WITH a AS (
  SELECT station IS NULL AS no_station,
         NOT coalesce(regexp_full_match(trim(aqi), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AS bad_aqi,
         (CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN try_cast(trim(timestamp) AS TIMESTAMP) END) IS NULL AS bad_ts
  FROM aqi_readings)
SELECT 'aqi' AS feed, 'raw' AS check_name, CAST(count(*) AS BIGINT) AS rows FROM a
UNION ALL SELECT 'aqi', 'null_station', CAST(count(*) FILTER (WHERE no_station) AS BIGINT) FROM a
UNION ALL SELECT 'aqi', 'bad_aqi', CAST(count(*) FILTER (WHERE bad_aqi) AS BIGINT) FROM a
UNION ALL SELECT 'aqi', 'bad_timestamp', CAST(count(*) FILTER (WHERE bad_ts) AS BIGINT) FROM a
UNION ALL SELECT 'aqi', 'kept', CAST(count(*) FILTER (WHERE NOT (no_station OR bad_aqi OR bad_ts)) AS BIGINT) FROM a
UNION ALL SELECT 'traffic', 'raw', CAST(count(*) AS BIGINT) FROM traffic_readings
UNION ALL SELECT 'traffic', 'null_point', CAST(count(*) FILTER (WHERE point IS NULL) AS BIGINT) FROM traffic_readings
UNION ALL SELECT 'traffic', 'kept', CAST(count(point) AS BIGINT) FROM traffic_readings
UNION ALL SELECT 'weather', 'raw', CAST(count(*) AS BIGINT) FROM weather_readings
UNION ALL SELECT 'weather', 'null_temp', CAST(count(*) FILTER (WHERE temp IS NULL) AS BIGINT) FROM weather_readings
UNION ALL SELECT 'weather', 'kept', CAST(count(temp) AS BIGINT) FROM weather_readings
UNION ALL SELECT 'uv', 'raw', CAST(count(*) AS BIGINT) FROM uv_readings
UNION ALL SELECT 'uv', 'kept', CAST(count(*) AS BIGINT) FROM uv_readings
