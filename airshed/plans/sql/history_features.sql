-- Training rows: ten features and the label.
WITH codes AS (SELECT station_name, CAST(row_number() OVER (ORDER BY station_name COLLATE C) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT station_name FROM aqi_history)),
hf AS (
  SELECT h.day, h.station_name, coalesce(pm10, 0.0) AS pm10, coalesce(so2, 0.0) AS so2,
         coalesce(co, 0.0) AS co, coalesce(o3, 0.0) AS o3, coalesce(no2, 0.0) AS no2,
         CAST(month(h.day) AS INTEGER) AS month, CAST(isodow(h.day) - 1 AS INTEGER) AS dayofweek, CAST(year(h.day) AS INTEGER) AS year, CAST(month(h.day) BETWEEN 6 AND 10 AS INTEGER) AS is_dry_season, coalesce(c.code, 0) AS stasiun_enc, max_index AS label
  FROM aqi_history h LEFT JOIN codes c USING (station_name))
SELECT * FROM hf
