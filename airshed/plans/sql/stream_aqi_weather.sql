-- Each distinct air-quality reading with the weather of its station in the hour before.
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
readings AS (SELECT DISTINCT station, timestamp, aqi FROM clean),
records AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM weather_readings),
weather AS (
  SELECT station, CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN try_cast(trim(timestamp) AS TIMESTAMP) END AS measured,
         CAST(temp AS FLOAT) AS temp, CAST(humidity AS FLOAT) AS humidity, CAST(wind_speed AS FLOAT) AS wind_speed,
         CAST(rain_1h AS FLOAT) AS rain
  FROM records WHERE temp IS NOT NULL)
SELECT r.station, r.timestamp, r.aqi, count(w.measured) AS weather_readings, avg(w.temp) AS temp, avg(w.humidity) AS humidity,
       avg(w.wind_speed) AS wind_speed, avg(w.rain) AS rain
FROM readings r LEFT JOIN weather w
  ON w.station = r.station AND w.measured <= r.timestamp AND w.measured > r.timestamp - INTERVAL 1 HOUR
GROUP BY ALL
