-- Dashboard corridor bars.
WITH clean AS (
  SELECT point, timestamp, CAST(congestion_pct AS FLOAT) AS congestion_pct,
         CAST(current_speed AS FLOAT) AS current_speed,
         CAST(free_flow_speed AS FLOAT) AS free_flow_speed, landed_at
  FROM traffic_readings WHERE point IS NOT NULL),
ts_ AS (SELECT point, avg(congestion_pct) AS c, avg(current_speed) AS s FROM clean GROUP BY point)
SELECT point, CAST(floor(c + 0.5) AS BIGINT) AS congestion_whole,
       CAST(least(floor(c + 0.5), 100) AS BIGINT) AS bar_pct, round(s, 1) AS speed,
       CASE WHEN c >= 60 THEN 'Heavy' WHEN c >= 30 THEN 'Moderate' ELSE 'Light' END AS traffic_status
FROM ts_
