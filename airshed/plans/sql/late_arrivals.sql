-- Readings landed more than an hour after their event time, per feed.
SELECT 'aqi' AS feed, CAST(count(l) AS BIGINT) AS timed_rows,
       CAST(count(*) FILTER (WHERE l > 3600000000) AS BIGINT) AS late_rows,
       max(l) / 3600e6 AS max_lateness_hours
FROM (SELECT epoch_us(landed_at) - epoch_us(CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN try_cast(trim(timestamp) AS TIMESTAMP) END) AS l FROM aqi_readings) WHERE l IS NOT NULL
UNION ALL
SELECT 'weather' AS feed, CAST(count(l) AS BIGINT) AS timed_rows,
       CAST(count(*) FILTER (WHERE l > 3600000000) AS BIGINT) AS late_rows,
       max(l) / 3600e6 AS max_lateness_hours
FROM (SELECT epoch_us(landed_at) - epoch_us(CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN try_cast(trim(timestamp) AS TIMESTAMP) END) AS l FROM weather_readings) WHERE l IS NOT NULL
UNION ALL
SELECT 'traffic' AS feed, CAST(count(l) AS BIGINT) AS timed_rows,
       CAST(count(*) FILTER (WHERE l > 3600000000) AS BIGINT) AS late_rows,
       max(l) / 3600e6 AS max_lateness_hours
FROM (SELECT epoch_us(landed_at) - epoch_us(CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN try_cast(trim(timestamp) AS TIMESTAMP) END) AS l FROM traffic_readings) WHERE l IS NOT NULL
UNION ALL
SELECT 'uv' AS feed, CAST(count(l) AS BIGINT) AS timed_rows,
       CAST(count(*) FILTER (WHERE l > 3600000000) AS BIGINT) AS late_rows,
       max(l) / 3600e6 AS max_lateness_hours
FROM (SELECT epoch_us(landed_at) - epoch_us(CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN try_cast(trim(timestamp) AS TIMESTAMP) END) AS l FROM uv_readings) WHERE l IS NOT NULL
