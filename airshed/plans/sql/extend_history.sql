-- The training history, then each live station's local (UTC+7) days under its name on that day.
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
days AS (
  SELECT station, CAST(timestamp + INTERVAL 7 HOUR AS DATE) AS day, max(pm10) AS pm10, max(so2) AS so2,
         max(co) AS co, max(o3) AS o3, max(no2) AS no2, CAST(max(aqi) AS DOUBLE) AS max_index
  FROM clean GROUP BY ALL),
dated AS (
  SELECT d.station, d.day, a.alias FROM days d JOIN site_aliases a ON a.site = d.station AND a.valid_from <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.station, d.day ORDER BY a.valid_from DESC) = 1),
named AS (
  SELECT d.*, CASE WHEN n.station IS NOT NULL THEN n.alias ELSE s.alias END AS station_name
  FROM days d LEFT JOIN dated n ON n.station = d.station AND n.day = d.day
  LEFT JOIN sites s ON s.site = d.station AND s.kind = 'station')
SELECT day, station_name, CAST(NULL AS VARCHAR) AS station, pm10, so2, co, o3, no2, max_index FROM aqi_history
UNION ALL
SELECT day, station_name, station, pm10, so2, co, o3, no2, max_index FROM named WHERE station_name IS NOT NULL
