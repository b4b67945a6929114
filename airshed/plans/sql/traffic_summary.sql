-- Per-corridor traffic summary, most congested first.
WITH clean AS (
  SELECT point, timestamp, CAST(congestion_pct AS FLOAT) AS congestion_pct,
         CAST(current_speed AS FLOAT) AS current_speed,
         CAST(free_flow_speed AS FLOAT) AS free_flow_speed, landed_at
  FROM traffic_readings WHERE point IS NOT NULL)
SELECT point, avg(congestion_pct) AS avg_congestion, max(congestion_pct) AS max_congestion,
       avg(current_speed) AS avg_speed, avg(free_flow_speed) AS free_flow_speed,
       CAST(count(*) AS BIGINT) AS total_records,
       CASE WHEN avg(congestion_pct) >= 60 THEN 'Heavy' WHEN avg(congestion_pct) >= 30 THEN 'Moderate'
            ELSE 'Light' END AS traffic_status
FROM clean GROUP BY point ORDER BY avg_congestion DESC NULLS LAST, point
