-- Live station to training alias, code and coordinates.
WITH codes AS (SELECT station_name, CAST(row_number() OVER (ORDER BY station_name COLLATE C) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT station_name FROM aqi_history)),
st AS (SELECT site AS station, alias, lat, lon FROM sites WHERE kind = 'station'),
dflt AS (SELECT max(alias) AS a FROM st WHERE station = 'meridia-central'),
lookup AS (
  SELECT l.station, coalesce(st.alias, (SELECT a FROM dflt)) AS alias, st.lat, st.lon
  FROM (SELECT DISTINCT station FROM aqi_readings WHERE station IS NOT NULL) l
  LEFT JOIN st USING (station)),
coded AS (SELECT lookup.*, coalesce(codes.code, 0) AS stasiun_enc
          FROM lookup LEFT JOIN codes ON codes.station_name = lookup.alias)
SELECT station, alias, CAST(stasiun_enc AS INTEGER) AS stasiun_enc, lat, lon FROM coded
