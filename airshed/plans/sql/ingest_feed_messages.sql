-- Landed records per feed and UTC hour of the broker timestamp.
WITH m AS (SELECT topic, timestamp, try(decode(value)) AS v FROM feed_messages)
SELECT CASE topic WHEN 'env-aqi-raw' THEN 'aqi' WHEN 'env-weather-raw' THEN 'weather'
                  WHEN 'env-traffic-raw' THEN 'traffic' WHEN 'env-uv-raw' THEN 'uv' END AS feed,
       strftime(timestamp, '%Y') AS year, strftime(timestamp, '%m') AS month,
       strftime(timestamp, '%d') AS day, strftime(timestamp, '%H') AS hour,
       CAST(count(*) AS BIGINT) AS records
FROM m
WHERE topic IN ('env-aqi-raw', 'env-weather-raw', 'env-traffic-raw', 'env-uv-raw')
  AND v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' AND regexp_matches(v, '^\s*\{')
GROUP BY ALL
