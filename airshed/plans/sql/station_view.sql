-- Dashboard station cards.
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
ss AS (SELECT station, avg(aqi) AS avg_aqi, avg(pm25) AS avg_pm25, avg(temp) AS avg_temp,
              CAST(count(*) AS BIGINT) AS total_records FROM clean GROUP BY station)
SELECT station, CASE WHEN strpos(station, 'meridia-') = 0 THEN station ELSE substr(station, 1, strpos(station, 'meridia-') - 1) || substr(station, strpos(station, 'meridia-') + 8) END AS short_name,
       CAST(floor(avg_aqi + 0.5) AS BIGINT) AS aqi_whole, CASE WHEN avg_aqi <= 50 THEN 'Good' WHEN avg_aqi <= 100 THEN 'Moderate' WHEN avg_aqi <= 150 THEN 'Sensitive'
            WHEN avg_aqi <= 200 THEN 'Unhealthy' ELSE 'Very Unhealthy' END AS band,
       round(avg_pm25, 1) AS pm25, round(avg_temp, 1) AS temp, total_records
FROM ss
