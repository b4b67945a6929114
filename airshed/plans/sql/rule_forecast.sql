-- Rule-based next-hour forecast per station.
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
, inputs AS (
  SELECT station, avg(aqi) AS a, avg(humidity) AS h, avg(wind) AS w,
         first(lat ORDER BY timestamp DESC, lat DESC NULLS LAST, lon DESC NULLS LAST) AS lat,
         first(lon ORDER BY timestamp DESC, lat DESC NULLS LAST, lon DESC NULLS LAST) AS lon
  FROM clean GROUP BY station),
city AS (
  SELECT coalesce(avg(CAST(congestion_pct AS FLOAT)), 0.0) AS c
  FROM traffic_readings WHERE point IS NOT NULL),
scored AS (
  SELECT inputs.*, CAST(trunc(CASE WHEN h > 70 AND w < 2 THEN a * 1.1 + c * 0.1
                                   WHEN w > 5 THEN a * 0.9
                                   ELSE a + c * 0.05 END) AS INTEGER) AS p
  FROM inputs, city)
SELECT station, a AS current_avg_aqi, h AS avg_humidity, w AS avg_wind, lat, lon,
       p AS predicted_aqi_next_hour,
       CASE WHEN p <= 50 THEN 'Good' WHEN p <= 100 THEN 'Moderate'
            WHEN p <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN p <= 200 THEN 'Unhealthy'
            ELSE 'Very Unhealthy' END AS prediction_category
FROM scored
