-- Per-station forecast inputs with the coordinates of the latest reading.
WITH clean AS (
  SELECT * FROM (
    SELECT station,
           CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?')
                THEN try_cast(trim(timestamp) AS TIMESTAMP) END AS timestamp,
           CASE WHEN regexp_full_match(trim(aqi), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN try_cast(trunc(try_cast(trim(aqi) AS DECIMAL(38, 9))) AS INTEGER) END AS aqi,
           CAST(pm25 AS FLOAT) AS pm25, CAST(temp AS FLOAT) AS temp,
           CAST(humidity AS FLOAT) AS humidity, CAST(wind AS FLOAT) AS wind,
           pm10, no2, so2, co, o3, lat, lon, landed_at
    FROM aqi_readings)
  WHERE aqi IS NOT NULL AND station IS NOT NULL AND timestamp IS NOT NULL)
SELECT station, avg(aqi) AS current_avg_aqi, avg(humidity) AS avg_humidity, avg(wind) AS avg_wind,
       first(lat ORDER BY timestamp DESC, lat DESC NULLS LAST, lon DESC NULLS LAST) AS lat,
       first(lon ORDER BY timestamp DESC, lat DESC NULLS LAST, lon DESC NULLS LAST) AS lon
FROM clean GROUP BY station
