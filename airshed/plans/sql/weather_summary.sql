-- Per-station weather summary with the latest description.
WITH clean AS (
  SELECT station, timestamp, CAST(temp AS FLOAT) AS temp, CAST(feels_like AS FLOAT) AS feels_like,
         CAST(humidity AS FLOAT) AS humidity, CAST(wind_speed AS FLOAT) AS wind_speed,
         CAST(clouds AS FLOAT) AS clouds, CAST(rain_1h AS FLOAT) AS rain_1h, weather_desc, landed_at
  FROM weather_readings WHERE temp IS NOT NULL)
, keyed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?')
                 THEN try_cast(trim(timestamp) AS TIMESTAMP) END AS ts
  FROM clean)
SELECT station, avg(temp) AS avg_temp, avg(feels_like) AS avg_feels_like,
       avg(humidity) AS avg_humidity, avg(wind_speed) AS avg_wind_speed,
       avg(clouds) AS avg_clouds, avg(rain_1h) AS avg_rain,
       first(weather_desc ORDER BY ts IS NOT NULL DESC, ts DESC, weather_desc DESC NULLS LAST)
         AS weather_desc,
       CAST(count(*) AS BIGINT) AS total_records
FROM keyed GROUP BY station
