-- Dashboard weather cards.
WITH clean AS (
  SELECT station, timestamp, CAST(temp AS FLOAT) AS temp, CAST(feels_like AS FLOAT) AS feels_like,
         CAST(humidity AS FLOAT) AS humidity, CAST(wind_speed AS FLOAT) AS wind_speed,
         CAST(clouds AS FLOAT) AS clouds, CAST(rain_1h AS FLOAT) AS rain_1h, weather_desc, landed_at
  FROM weather_readings WHERE temp IS NOT NULL),
keyed AS (SELECT *, CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN try_cast(trim(timestamp) AS TIMESTAMP) END AS ts FROM clean),
ws AS (
  SELECT station, avg(temp) AS t, avg(feels_like) AS f, avg(humidity) AS h, avg(wind_speed) AS w,
         avg(clouds) AS c,
         first(weather_desc ORDER BY ts IS NOT NULL DESC, ts DESC, weather_desc DESC NULLS LAST) AS d
  FROM keyed GROUP BY station)
SELECT station, coalesce(CASE WHEN strpos(station, 'meridia-') = 0 THEN station ELSE substr(station, 1, strpos(station, 'meridia-') - 1) || substr(station, strpos(station, 'meridia-') + 8) END, 'Meridia') AS short_name, d AS weather_desc,
       round(t, 1) AS temp, round(f, 1) AS feels_like, round(h, 1) AS humidity, round(w, 1) AS wind,
       round(c, 0) AS clouds
FROM ws
