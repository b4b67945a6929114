-- Hours touched by rows landed since 2026-05-25, recomputed in full.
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
touched AS (SELECT DISTINCT date_trunc('hour', timestamp) AS hr FROM clean
            WHERE landed_at >= TIMESTAMP '2026-05-25 00:00:00')
SELECT strftime(date_trunc('hour', timestamp), '%Y-%m-%d %H:00') AS hour_bucket,
       avg(aqi) AS avg_aqi, max(aqi) AS max_aqi, min(aqi) AS min_aqi, avg(pm25) AS avg_pm25,
       CAST(count(*) AS BIGINT) AS total_records
FROM clean WHERE date_trunc('hour', timestamp) IN (SELECT hr FROM touched)
GROUP BY 1
