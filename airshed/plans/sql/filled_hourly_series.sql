-- Per station, an hourly series of mean AQI with gaps of up to 24 hours filled on a straight line.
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
hours AS (SELECT station, date_trunc('hour', timestamp) AS hour, avg(aqi) AS aqi FROM clean GROUP BY ALL),
steps AS (
  SELECT *, lead(hour) OVER w AS next_hour, lead(aqi) OVER w AS next_aqi FROM hours
  WINDOW w AS (PARTITION BY station ORDER BY hour)),
filled AS (
  SELECT station, unnest(generate_series(hour + INTERVAL 1 HOUR, next_hour - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS filled_hour,
         hour, aqi, next_hour, next_aqi
  FROM steps WHERE next_hour - hour <= INTERVAL 25 HOUR)
SELECT station, strftime(hour, '%Y-%m-%d %H:00') AS hour_bucket, aqi AS avg_aqi, FALSE AS filled FROM hours
UNION ALL
SELECT station, strftime(filled_hour, '%Y-%m-%d %H:00'),
       aqi + (next_aqi - aqi) * (epoch(filled_hour) - epoch(hour)) / (epoch(next_hour) - epoch(hour)), TRUE
FROM filled
