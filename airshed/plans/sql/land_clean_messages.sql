-- Per feed and hour of measurement: distinct records, repeated messages and unusable messages.
WITH m AS (
  SELECT CASE topic WHEN 'env-aqi-raw' THEN 'aqi' WHEN 'env-weather-raw' THEN 'weather'
                    WHEN 'env-traffic-raw' THEN 'traffic' WHEN 'env-uv-raw' THEN 'uv' END AS feed,
         value, try(decode(value)) AS v
  FROM feed_messages),
judged AS (
  SELECT feed, value, v, coalesce(try(json_type(v)) = 'OBJECT' AND regexp_matches(v, '^\s*\{'), FALSE) AS usable
  FROM m WHERE feed IS NOT NULL),
timed AS (
  SELECT feed, value, usable, CASE WHEN usable THEN trim(try(v->>'$.timestamp')) END AS text FROM judged)
SELECT feed,
       strftime(CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN try_cast(text AS TIMESTAMP) END,
                '%Y-%m-%d %H:00') AS hour_bucket,
       count(DISTINCT value) FILTER (WHERE usable) AS records,
       count(*) FILTER (WHERE usable) - count(DISTINCT value) FILTER (WHERE usable) AS repeats,
       count(*) FILTER (WHERE NOT usable) AS unusable
FROM timed GROUP BY ALL
