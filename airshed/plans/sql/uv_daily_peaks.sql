-- Per UV point and local (UTC+7) day peak UV.
WITH clean AS (
  SELECT timestamp, lat, lon, CAST(uv AS FLOAT) AS uv, CAST(uv_max AS FLOAT) AS uv_max,
         CAST(ozone AS FLOAT) AS ozone, safe_exposure, landed_at
  FROM uv_readings),
timed AS (SELECT *, CAST(CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN try_cast(trim(timestamp) AS TIMESTAMP) END + INTERVAL 7 HOUR AS DATE) AS local_date FROM clean)
SELECT lat, lon, local_date, max(uv) AS max_uv,
       CASE WHEN max(uv) IS NULL THEN NULL WHEN max(uv) <= 2 THEN 'Low' WHEN max(uv) <= 5 THEN 'Moderate'
            WHEN max(uv) <= 7 THEN 'High' WHEN max(uv) <= 10 THEN 'Very High' ELSE 'Extreme' END AS uv_label,
       avg(ozone) AS avg_ozone, CAST(count(*) AS BIGINT) AS readings
FROM timed WHERE local_date IS NOT NULL GROUP BY lat, lon, local_date
