-- Per local (UTC+7) day and hundredth-of-a-degree cell, AQI from the five nearest stations within 5 km.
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
daily AS (
  SELECT station, CAST(timestamp + INTERVAL 7 HOUR AS DATE) AS local_date, avg(aqi) AS value FROM clean GROUP BY ALL),
places AS (
  SELECT site AS station, lat, lon FROM sites
  WHERE kind = 'station' AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
rows_near AS (
  SELECT station, lat, lon, unnest(range(CAST(floor(lat * 100) AS BIGINT) - 6, CAST(floor(lat * 100) AS BIGINT) + 7)) AS cell_lat
  FROM places),
cells AS (
  SELECT station, lat, lon, cell_lat,
         unnest(range(CAST(floor(lon * 100) AS BIGINT) - 20, CAST(floor(lon * 100) AS BIGINT) + 21)) AS cell_lon
  FROM rows_near),
reach AS (
  SELECT station, cell_lat, cell_lon, 2 * 6371 * asin(sqrt(
           pow(sin(radians((cell_lat + 0.5) / 100 - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians((cell_lat + 0.5) / 100)) * pow(sin(radians((cell_lon + 0.5) / 100 - lon) / 2), 2))) AS km
  FROM cells),
used AS (
  SELECT local_date, cell_lat, cell_lon, value, km FROM daily JOIN reach USING (station) WHERE km <= 5
  QUALIFY row_number() OVER (PARTITION BY local_date, cell_lat, cell_lon ORDER BY round(km, 9), station) <= 5)
SELECT local_date, cell_lat, cell_lon,
       greatest(min(value), least(max(value), sum(value / pow(greatest(km, 0.1), 2)) / sum(1 / pow(greatest(km, 0.1), 2)))) AS aqi,
       count(*) AS stations, min(km) AS nearest_km
FROM used GROUP BY ALL
