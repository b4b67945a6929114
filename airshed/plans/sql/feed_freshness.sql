-- Newest reading per feed and site, and hours of silence before 2026-06-01.
SELECT 'aqi' AS feed, site, CAST(count(*) AS BIGINT) AS readings, max(ts) AS latest_event,
       max(landed_at) AS latest_landing,
       (epoch_us(TIMESTAMP '2026-06-01 00:00:00') - epoch_us(max(ts))) / 3600e6 AS silent_hours
FROM (SELECT station AS site, CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN try_cast(trim(timestamp) AS TIMESTAMP) END AS ts, landed_at FROM aqi_readings)
WHERE site IS NOT NULL GROUP BY site
UNION ALL
SELECT 'weather' AS feed, site, CAST(count(*) AS BIGINT) AS readings, max(ts) AS latest_event,
       max(landed_at) AS latest_landing,
       (epoch_us(TIMESTAMP '2026-06-01 00:00:00') - epoch_us(max(ts))) / 3600e6 AS silent_hours
FROM (SELECT station AS site, CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN try_cast(trim(timestamp) AS TIMESTAMP) END AS ts, landed_at FROM weather_readings)
WHERE site IS NOT NULL GROUP BY site
UNION ALL
SELECT 'traffic' AS feed, site, CAST(count(*) AS BIGINT) AS readings, max(ts) AS latest_event,
       max(landed_at) AS latest_landing,
       (epoch_us(TIMESTAMP '2026-06-01 00:00:00') - epoch_us(max(ts))) / 3600e6 AS silent_hours
FROM (SELECT point AS site, CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN try_cast(trim(timestamp) AS TIMESTAMP) END AS ts, landed_at FROM traffic_readings)
WHERE site IS NOT NULL GROUP BY site
UNION ALL
SELECT 'uv' AS feed, site, CAST(count(*) AS BIGINT) AS readings, max(ts) AS latest_event,
       max(landed_at) AS latest_landing,
       (epoch_us(TIMESTAMP '2026-06-01 00:00:00') - epoch_us(max(ts))) / 3600e6 AS silent_hours
FROM (SELECT CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN CAST(lat AS VARCHAR) || ',' || CAST(lon AS VARCHAR) END AS site, CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN try_cast(trim(timestamp) AS TIMESTAMP) END AS ts, landed_at FROM uv_readings)
WHERE site IS NOT NULL GROUP BY site
