-- Per feed and event hour: distinct records, repeats removed, first and last landing.
WITH kept AS (
  SELECT 'aqi' AS feed, CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN strftime(try_cast(trim(timestamp) AS TIMESTAMP), '%Y-%m-%d %H:00') END AS hour_bucket, copies, landed
  FROM (SELECT * EXCLUDE (landed_at), count(*) AS copies, min(landed_at) AS landed FROM aqi_readings GROUP BY ALL)
  UNION ALL
  SELECT 'weather' AS feed, CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN strftime(try_cast(trim(timestamp) AS TIMESTAMP), '%Y-%m-%d %H:00') END AS hour_bucket, copies, landed
  FROM (SELECT * EXCLUDE (landed_at), count(*) AS copies, min(landed_at) AS landed FROM weather_readings GROUP BY ALL)
  UNION ALL
  SELECT 'traffic' AS feed, CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN strftime(try_cast(trim(timestamp) AS TIMESTAMP), '%Y-%m-%d %H:00') END AS hour_bucket, copies, landed
  FROM (SELECT * EXCLUDE (landed_at), count(*) AS copies, min(landed_at) AS landed FROM traffic_readings GROUP BY ALL)
  UNION ALL
  SELECT 'uv' AS feed, CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN strftime(try_cast(trim(timestamp) AS TIMESTAMP), '%Y-%m-%d %H:00') END AS hour_bucket, copies, landed
  FROM (SELECT * EXCLUDE (landed_at), count(*) AS copies, min(landed_at) AS landed FROM uv_readings GROUP BY ALL))
SELECT feed, hour_bucket, CAST(count(*) AS BIGINT) AS records, CAST(sum(copies) - count(*) AS BIGINT) AS removed,
       min(landed) AS first_landed, max(landed) AS last_landed
FROM kept GROUP BY ALL
