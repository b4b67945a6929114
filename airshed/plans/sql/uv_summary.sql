-- One-row UV summary.
WITH clean AS (
  SELECT timestamp, lat, lon, CAST(uv AS FLOAT) AS uv, CAST(uv_max AS FLOAT) AS uv_max,
         CAST(ozone AS FLOAT) AS ozone, safe_exposure, landed_at
  FROM uv_readings)
SELECT avg(uv) AS avg_uv, max(uv_max) AS max_uv, avg(ozone) AS avg_ozone,
       CAST(count(*) AS BIGINT) AS total_records
FROM clean
