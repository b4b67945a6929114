-- Silences of more than 24 hours between the first arrivals of a sensor's records, or up to the newest message.
WITH m AS (
  SELECT CASE topic WHEN 'env-aqi-raw' THEN 'aqi' WHEN 'env-weather-raw' THEN 'weather'
                    WHEN 'env-traffic-raw' THEN 'traffic' WHEN 'env-uv-raw' THEN 'uv' END AS feed,
         timestamp, try(decode(value)) AS v
  FROM feed_messages),
records AS (
  SELECT feed, CASE feed WHEN 'uv' THEN NULL WHEN 'traffic' THEN v->>'$.point' ELSE v->>'$.station' END AS site,
         v, min(timestamp) AS arrived
  FROM m
  WHERE feed IS NOT NULL AND v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' AND regexp_matches(v, '^\s*\{')
  GROUP BY ALL),
seen AS (
  SELECT feed, site, arrived AS last_seen, lead(arrived) OVER (PARTITION BY feed, site ORDER BY arrived) AS cleared_at
  FROM records WHERE feed = 'uv' OR site IS NOT NULL)
SELECT feed, site, last_seen, last_seen + INTERVAL 24 HOUR AS alerted_at, cleared_at
FROM seen
WHERE coalesce(cleared_at, (SELECT max(timestamp) FROM feed_messages)) > last_seen + INTERVAL 24 HOUR
