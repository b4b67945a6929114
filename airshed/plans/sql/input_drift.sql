-- Pollutant values at scoring against the training values.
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
means AS (
  SELECT station, avg(aqi) AS avg_aqi, avg(pm25) AS avg_pm25, avg(pm10) AS pm10, avg(so2) AS so2,
         avg(co) AS co, avg(o3) AS o3, avg(no2) AS no2
  FROM clean GROUP BY station),
features AS (SELECT unnest(['pm10', 'so2', 'co', 'o3', 'no2']) AS feature),
sources AS (SELECT unnest(['proxy', 'live']) AS source),
trained AS (
  SELECT feature, round(coalesce(CASE feature WHEN 'pm10' THEN pm10 WHEN 'so2' THEN so2 WHEN 'co' THEN co
                                              WHEN 'o3' THEN o3 ELSE no2 END, 0), 6) AS x
  FROM aqi_history, features WHERE max_index IS NOT NULL),
scored AS (
  SELECT source, feature, round(coalesce(
           CASE WHEN source = 'proxy' THEN CASE feature WHEN 'pm10' THEN avg_pm25 WHEN 'o3' THEN avg_aqi * 0.01 ELSE 0 END
                ELSE CASE feature WHEN 'pm10' THEN pm10 WHEN 'so2' THEN so2 WHEN 'co' THEN co WHEN 'o3' THEN o3 ELSE no2 END
           END, 0), 6) AS x
  FROM means, features, sources),
points AS (
  SELECT source, feature, x, 1 AS t, 0 AS s FROM trained, sources
  UNION ALL SELECT source, feature, x, 0, 1 FROM scored),
running AS (
  SELECT *, sum(t) OVER upto AS t_upto, sum(s) OVER upto AS s_upto,
         sum(t) OVER everything AS t_all, sum(s) OVER everything AS s_all,
         min(CASE WHEN t = 1 THEN x END) OVER everything AS low, max(CASE WHEN t = 1 THEN x END) OVER everything AS high
  FROM points
  WINDOW upto AS (PARTITION BY source, feature ORDER BY x RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         everything AS (PARTITION BY source, feature))
SELECT source, feature, CAST(coalesce(sum(s), 0) AS BIGINT) AS stations, avg(CASE WHEN t = 1 THEN x END) AS training_mean,
       avg(CASE WHEN s = 1 THEN x END) AS scoring_mean,
       CASE WHEN sum(t) > 0 AND sum(s) > 0 THEN sum(CASE WHEN s = 1 AND (x < low OR x > high) THEN 1 ELSE 0 END) / sum(s) END AS outside,
       CASE WHEN sum(t) > 0 AND sum(s) > 0 THEN max(abs(t_upto / t_all - s_upto / s_all)) END AS distance
FROM sources CROSS JOIN features LEFT JOIN running USING (source, feature)
GROUP BY source, feature
