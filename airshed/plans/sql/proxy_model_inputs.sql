-- Stand-in pollutant inputs per station.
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
ss AS (SELECT station, avg(aqi) AS avg_aqi, avg(pm25) AS avg_pm25 FROM clean GROUP BY station),
proxy AS (SELECT station, coalesce(avg_pm25, 0.0) AS pm10, 0.0 AS so2, 0.0 AS co,
                 coalesce(avg_aqi * 0.01, 0.0) AS o3, 0.0 AS no2 FROM ss)
SELECT * FROM proxy
