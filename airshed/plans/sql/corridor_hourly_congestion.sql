-- Per corridor and UTC hour congestion.
WITH clean AS (
  SELECT point, timestamp, CAST(congestion_pct AS FLOAT) AS congestion_pct,
         CAST(current_speed AS FLOAT) AS current_speed,
         CAST(free_flow_speed AS FLOAT) AS free_flow_speed, landed_at
  FROM traffic_readings WHERE point IS NOT NULL),
timed AS (SELECT *, CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN try_cast(trim(timestamp) AS TIMESTAMP) END AS ts FROM clean)
SELECT point, strftime(date_trunc('hour', ts), '%Y-%m-%d %H:00') AS hour_bucket, avg(congestion_pct) AS avg_congestion,
       avg(current_speed) AS avg_speed, CAST(count(*) AS BIGINT) AS readings,
       CASE WHEN avg(congestion_pct) >= 60 THEN 'Heavy' WHEN avg(congestion_pct) >= 30 THEN 'Moderate'
            ELSE 'Light' END AS traffic_status
FROM timed WHERE ts IS NOT NULL GROUP BY point, hour_bucket
