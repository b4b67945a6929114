-- Error of past predictions against the AQI of the following hour.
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
preds AS (SELECT DISTINCT run_id, station, ml_predicted_aqi, strptime(run_id, '%Y%m%d_%H%M%S') AS rt
          FROM prediction_log),
obs AS (SELECT p.run_id, p.station, p.ml_predicted_aqi, avg(c.aqi) AS observed
        FROM preds p JOIN clean c ON c.station = p.station
         AND c.timestamp >= p.rt AND c.timestamp < p.rt + INTERVAL 1 HOUR
        GROUP BY ALL)
SELECT station, CAST(count(*) AS BIGINT) AS runs, avg(abs(ml_predicted_aqi - observed)) AS mae,
       avg(ml_predicted_aqi - observed) AS bias
FROM obs GROUP BY station
