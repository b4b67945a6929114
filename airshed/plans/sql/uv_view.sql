-- Dashboard UV panel.
WITH clean AS (
  SELECT timestamp, lat, lon, CAST(uv AS FLOAT) AS uv, CAST(uv_max AS FLOAT) AS uv_max,
         CAST(ozone AS FLOAT) AS ozone, safe_exposure, landed_at
  FROM uv_readings),
s AS (SELECT avg(uv) AS a, max(uv_max) AS m, avg(ozone) AS o FROM clean),
latest AS (SELECT first(safe_exposure ORDER BY t DESC, safe_exposure DESC NULLS LAST) AS safe
           FROM (SELECT CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN try_cast(trim(timestamp) AS TIMESTAMP) END AS t, safe_exposure FROM clean) WHERE t IS NOT NULL)
SELECT round(a, 1) AS uv, round(CAST(m AS DOUBLE), 2) AS uv_peak, round(o, 1) AS ozone,
       CASE WHEN a IS NULL THEN NULL WHEN a <= 2 THEN 'Low' WHEN a <= 5 THEN 'Moderate'
            WHEN a <= 7 THEN 'High' WHEN a <= 10 THEN 'Very High' ELSE 'Extreme' END AS uv_label,
       a = 0 AS night, CASE WHEN a = 0 THEN NULL ELSE safe END AS safe_exposure
FROM s, latest
