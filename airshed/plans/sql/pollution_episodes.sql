-- Unbroken runs of unhealthy hours per station.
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
hours AS (
  SELECT station, date_trunc('hour', timestamp) AS hour, sum(aqi) AS total, count(*) AS n, max(aqi) AS peak
  FROM clean GROUP BY ALL HAVING avg(aqi) > 150),
begun AS (
  SELECT *, coalesce(hour - lag(hour) OVER w <> INTERVAL 1 HOUR, true) AS new_run
  FROM hours WINDOW w AS (PARTITION BY station ORDER BY hour)),
runs AS (
  SELECT *, sum(new_run::INT) OVER (PARTITION BY station ORDER BY hour) AS run FROM begun)
SELECT station, strftime(min(hour), '%Y-%m-%d %H:00') AS start_hour, strftime(max(hour), '%Y-%m-%d %H:00') AS end_hour,
       CAST(count(*) AS BIGINT) AS hours, sum(total) / sum(n) AS avg_aqi, max(peak) AS peak_aqi
FROM runs GROUP BY station, run
