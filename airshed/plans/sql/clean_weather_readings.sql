-- Cleaned weather readings.
WITH clean AS (
  SELECT station, timestamp, CAST(temp AS FLOAT) AS temp, CAST(feels_like AS FLOAT) AS feels_like,
         CAST(humidity AS FLOAT) AS humidity, CAST(wind_speed AS FLOAT) AS wind_speed,
         CAST(clouds AS FLOAT) AS clouds, CAST(rain_1h AS FLOAT) AS rain_1h, weather_desc, landed_at
  FROM weather_readings WHERE temp IS NOT NULL)
SELECT * FROM clean
