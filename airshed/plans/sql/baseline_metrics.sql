-- Per-station mean-label predictor on the forest's test split.
WITH codes AS (SELECT station_name, CAST(row_number() OVER (ORDER BY station_name COLLATE C) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT station_name FROM aqi_history)),
hf AS (
  SELECT h.day, h.station_name, coalesce(pm10, 0.0) AS pm10, coalesce(so2, 0.0) AS so2,
         coalesce(co, 0.0) AS co, coalesce(o3, 0.0) AS o3, coalesce(no2, 0.0) AS no2,
         CAST(month(h.day) AS INTEGER) AS month, CAST(isodow(h.day) - 1 AS INTEGER) AS dayofweek, CAST(year(h.day) AS INTEGER) AS year, CAST(month(h.day) BETWEEN 6 AND 10 AS INTEGER) AS is_dry_season, coalesce(c.code, 0) AS stasiun_enc, max_index AS label
  FROM aqi_history h LEFT JOIN codes c USING (station_name)),
lab AS (SELECT *, (CAST(day AS DATE) - DATE '1970-01-01') % 5 = 0 AS is_test FROM hf WHERE label IS NOT NULL),
tr AS (SELECT * FROM lab WHERE NOT is_test),
te AS (SELECT * FROM lab WHERE is_test),
means AS (SELECT station_name, avg(label) AS m FROM tr GROUP BY station_name),
pred AS (SELECT te.label, coalesce(means.m, (SELECT avg(label) FROM tr)) AS p
         FROM te LEFT JOIN means USING (station_name))
SELECT avg(abs(p - label)) AS mae, sqrt(avg((p - label) * (p - label))) AS rmse,
       1 - sum((p - label) * (p - label)) / (var_pop(label) * count(*)) AS r2,
       (SELECT CAST(count(*) AS BIGINT) FROM tr) AS training_samples,
       CAST(count(*) AS BIGINT) AS test_samples
FROM pred
