-- Per-station model features for the run time 2026-06-01 00:00 UTC.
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
                 coalesce(avg_aqi * 0.01, 0.0) AS o3, 0.0 AS no2 FROM ss),
codes AS (SELECT station_name, CAST(row_number() OVER (ORDER BY station_name COLLATE C) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT station_name FROM aqi_history)),
st AS (SELECT site AS station, alias, lat, lon FROM sites WHERE kind = 'station'),
dflt AS (SELECT max(alias) AS a FROM st WHERE station = 'meridia-central'),
lookup AS (
  SELECT l.station, coalesce(st.alias, (SELECT a FROM dflt)) AS alias, st.lat, st.lon
  FROM (SELECT DISTINCT station FROM aqi_readings WHERE station IS NOT NULL) l
  LEFT JOIN st USING (station)),
coded AS (SELECT lookup.*, coalesce(codes.code, 0) AS stasiun_enc
          FROM lookup LEFT JOIN codes ON codes.station_name = lookup.alias)
SELECT p.station, p.pm10, p.so2, p.co, p.o3, p.no2, CAST(month(DATE '2026-06-01') AS INTEGER) AS month, CAST(isodow(DATE '2026-06-01') - 1 AS INTEGER) AS dayofweek, CAST(year(DATE '2026-06-01') AS INTEGER) AS year, CAST(month(DATE '2026-06-01') BETWEEN 6 AND 10 AS INTEGER) AS is_dry_season,
       CAST(coalesce(c.stasiun_enc, 0) AS INTEGER) AS stasiun_enc
FROM proxy p LEFT JOIN coded c USING (station)
