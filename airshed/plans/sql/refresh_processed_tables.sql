-- Row counts of the six processed tables.
WITH clean AS (
  SELECT * FROM (
    SELECT station,
           CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN try_cast(trim(timestamp) AS TIMESTAMP) END AS timestamp,
           CASE WHEN regexp_full_match(trim(aqi), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN try_cast(trunc(try_cast(trim(aqi) AS DECIMAL(38, 9))) AS INTEGER) END AS aqi,
           CAST(pm25 AS FLOAT) AS pm25, CAST(temp AS FLOAT) AS temp,
           CAST(humidity AS FLOAT) AS humidity, CAST(wind AS FLOAT) AS wind,
           pm10, no2, so2, co, o3, lat, lon, landed_at
    FROM aqi_readings)
  WHERE aqi IS NOT NULL AND station IS NOT NULL AND timestamp IS NOT NULL)
SELECT 'station_summary' AS table_name, CAST(count(DISTINCT station) AS BIGINT) AS rows FROM clean
UNION ALL SELECT 'traffic_summary', CAST(count(DISTINCT point) AS BIGINT) FROM traffic_readings WHERE point IS NOT NULL
UNION ALL SELECT 'uv_summary', CAST(1 AS BIGINT)
UNION ALL SELECT 'weather_summary', CAST((SELECT count(*) FROM (SELECT DISTINCT station FROM weather_readings WHERE temp IS NOT NULL)) AS BIGINT)
UNION ALL SELECT 'predictions', CAST(count(DISTINCT station) AS BIGINT) FROM clean
UNION ALL SELECT 'timeseries', CAST(count(DISTINCT date_trunc('hour', timestamp)) AS BIGINT) FROM clean
