-- City-wide mean congestion over all cleaned traffic readings.
WITH clean AS (
  SELECT point, timestamp, CAST(congestion_pct AS FLOAT) AS congestion_pct,
         CAST(current_speed AS FLOAT) AS current_speed,
         CAST(free_flow_speed AS FLOAT) AS free_flow_speed, landed_at
  FROM traffic_readings WHERE point IS NOT NULL)
SELECT coalesce(avg(congestion_pct), 0.0) AS avg_congestion FROM clean
