-- Cleaned UV readings.
WITH clean AS (
  SELECT timestamp, lat, lon, CAST(uv AS FLOAT) AS uv, CAST(uv_max AS FLOAT) AS uv_max,
         CAST(ozone AS FLOAT) AS ozone, safe_exposure, landed_at
  FROM uv_readings)
SELECT * FROM clean
