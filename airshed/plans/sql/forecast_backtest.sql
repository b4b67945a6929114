-- The rule forecast from readings before each hour against that hour's mean AQI.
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
hours AS (SELECT station, date_trunc('hour', timestamp) AS hour, avg(aqi) AS observed FROM clean GROUP BY ALL),
inputs AS (
  SELECT h.station, h.hour, h.observed, avg(c.aqi) AS a, avg(c.humidity) AS hum, avg(c.wind) AS wind
  FROM hours h JOIN clean c ON c.station = h.station AND c.timestamp < h.hour GROUP BY ALL),
traffic AS (
  SELECT CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN try_cast(trim(timestamp) AS TIMESTAMP) END AS ts,
         CAST(congestion_pct AS FLOAT) AS congestion_pct
  FROM traffic_readings WHERE point IS NOT NULL),
city AS (
  SELECT d.hour, coalesce(avg(t.congestion_pct), 0) AS c
  FROM (SELECT DISTINCT hour FROM hours) d LEFT JOIN traffic t ON t.ts < d.hour GROUP BY ALL),
scored AS (
  SELECT station, observed,
         CAST(trunc(CASE WHEN hum > 70 AND wind < 2 THEN a * 1.1 + c * 0.1 WHEN wind > 5 THEN a * 0.9
                         ELSE a + c * 0.05 END) AS INTEGER) AS forecast
  FROM inputs JOIN city USING (hour))
SELECT station, CAST(count(*) AS BIGINT) AS hours, avg(abs(forecast - observed)) AS mae, avg(forecast - observed) AS bias
FROM scored GROUP BY station
