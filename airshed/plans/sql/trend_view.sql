-- Dashboard hourly trend in UTC+7.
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
  WHERE aqi IS NOT NULL AND station IS NOT NULL AND timestamp IS NOT NULL),
h AS (SELECT date_trunc('hour', timestamp) AS hr, avg(aqi) AS a, max(aqi) AS mx, min(aqi) AS mn
      FROM clean GROUP BY 1)
SELECT strftime(hr, '%Y-%m-%d %H:00') AS hour_bucket,
       strftime(hr + INTERVAL 7 HOUR, '%Y-%m-%d %H:00') AS local_hour,
       CAST(floor(a + 0.5) AS BIGINT) AS avg_whole, mx AS max_aqi, mn AS min_aqi,
       CASE WHEN floor(a + 0.5) <= 50 THEN 'Good' WHEN floor(a + 0.5) <= 100 THEN 'Moderate' WHEN floor(a + 0.5) <= 150 THEN 'Sensitive'
            WHEN floor(a + 0.5) <= 200 THEN 'Unhealthy' ELSE 'Very Unhealthy' END AS band
FROM h
