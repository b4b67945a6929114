-- Live stations per training alias and how many fell back to the default alias.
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
codes AS (SELECT station_name, CAST(row_number() OVER (ORDER BY station_name COLLATE C) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT station_name FROM aqi_history)),
st AS (SELECT site AS station, alias FROM sites WHERE kind = 'station'),
dflt AS (SELECT max(alias) AS a FROM st WHERE station = 'meridia-central'),
live AS (SELECT DISTINCT station FROM aqi_readings WHERE station IS NOT NULL),
per AS (
  SELECT l.station, coalesce(st.alias, (SELECT a FROM dflt)) AS alias, st.alias IS NULL AS fallback,
         (SELECT count(*) FROM clean c WHERE c.station = l.station) AS readings
  FROM live l LEFT JOIN st USING (station))
SELECT per.alias, CAST(coalesce(codes.code, 0) AS INTEGER) AS stasiun_enc,
       CAST(count(*) AS BIGINT) AS stations, CAST(count(*) FILTER (WHERE fallback) AS BIGINT) AS fallback_stations,
       CAST(sum(readings) AS BIGINT) AS readings
FROM per LEFT JOIN codes ON codes.station_name = per.alias
GROUP BY per.alias, codes.code
