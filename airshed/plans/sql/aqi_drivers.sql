-- Correlation of hourly air quality with each factor.
WITH clean AS (
  SELECT * FROM (
    SELECT station,
           CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN try_cast(trim(timestamp) AS TIMESTAMP) END AS timestamp,
           CASE WHEN regexp_full_match(trim(aqi), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN try_cast(trunc(try_cast(trim(aqi) AS DECIMAL(38, 9))) AS INTEGER) END AS aqi,
           CAST(pm25 AS FLOAT) AS pm25, CAST(temp AS FLOAT) AS temp,
           CAST(humidity AS FLOAT) AS humidity, CAST(wind AS FLOAT) AS wind,
           pm10, no2, so2, co, o3, lat, lon, landed_at
    FROM aqi_readings)
  WHERE aqi IS NOT NULL AND station IS NOT NULL AND timestamp IS NOT NULL),
series AS (
  SELECT station, strftime(timestamp, '%Y-%m-%d %H:00') AS hour_bucket, avg(aqi) AS avg_aqi FROM clean GROUP BY ALL),
weather AS (
  SELECT station, CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN strftime(try_cast(trim(timestamp) AS TIMESTAMP), '%Y-%m-%d %H:00') END AS hour_bucket, avg(CAST(temp AS FLOAT)) AS temp, avg(CAST(humidity AS FLOAT)) AS humidity,
         avg(CAST(wind_speed AS FLOAT)) AS wind_speed, avg(CAST(rain_1h AS FLOAT)) AS rain
  FROM weather_readings WHERE temp IS NOT NULL GROUP BY ALL),
traffic AS (
  SELECT point, CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN strftime(try_cast(trim(timestamp) AS TIMESTAMP), '%Y-%m-%d %H:00') END AS hour_bucket, avg(CAST(congestion_pct AS FLOAT)) AS congestion
  FROM traffic_readings GROUP BY ALL),
sun AS (
  SELECT lat, lon, CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN strftime(try_cast(trim(timestamp) AS TIMESTAMP), '%Y-%m-%d %H:00') END AS hour_bucket, avg(CAST(uv AS FLOAT)) AS uv FROM uv_readings GROUP BY ALL),
pairs AS (
  SELECT s.site AS station, p.kind, p.site, p.lat, p.lon,
         pow(sin(radians(p.lat - s.lat) / 2), 2)
         + cos(radians(s.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - s.lon) / 2), 2) AS apart
  FROM sites s, sites p
  WHERE s.kind = 'station' AND p.kind <> 'station' AND s.lat + s.lon + p.lat + p.lon IS NOT NULL),
near AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY station, kind ORDER BY apart, site) = 1),
conditions AS (
  SELECT a.station, a.hour_bucket, a.avg_aqi, w.temp, w.humidity, w.wind_speed, w.rain,
         c.site AS corridor, t.congestion, u.site AS uv_point, sun.uv
  FROM series a
  LEFT JOIN weather w ON w.station = a.station AND w.hour_bucket = a.hour_bucket
  LEFT JOIN near c ON c.station = a.station AND c.kind = 'corridor'
  LEFT JOIN traffic t ON t.point = c.site AND t.hour_bucket = a.hour_bucket
  LEFT JOIN near u ON u.station = a.station AND u.kind = 'uv_point'
  LEFT JOIN sun ON sun.lat = u.lat AND sun.lon = u.lon AND sun.hour_bucket = a.hour_bucket)
SELECT 'temp' AS factor, CAST(count(temp) AS BIGINT) AS station_hours,
       CASE WHEN min(temp) < max(temp) AND min(avg_aqi) FILTER (temp IS NOT NULL) < max(avg_aqi) FILTER (temp IS NOT NULL)
            THEN corr(avg_aqi, temp) END AS correlation FROM conditions
UNION ALL
SELECT 'humidity' AS factor, CAST(count(humidity) AS BIGINT) AS station_hours,
       CASE WHEN min(humidity) < max(humidity) AND min(avg_aqi) FILTER (humidity IS NOT NULL) < max(avg_aqi) FILTER (humidity IS NOT NULL)
            THEN corr(avg_aqi, humidity) END AS correlation FROM conditions
UNION ALL
SELECT 'wind_speed' AS factor, CAST(count(wind_speed) AS BIGINT) AS station_hours,
       CASE WHEN min(wind_speed) < max(wind_speed) AND min(avg_aqi) FILTER (wind_speed IS NOT NULL) < max(avg_aqi) FILTER (wind_speed IS NOT NULL)
            THEN corr(avg_aqi, wind_speed) END AS correlation FROM conditions
UNION ALL
SELECT 'rain' AS factor, CAST(count(rain) AS BIGINT) AS station_hours,
       CASE WHEN min(rain) < max(rain) AND min(avg_aqi) FILTER (rain IS NOT NULL) < max(avg_aqi) FILTER (rain IS NOT NULL)
            THEN corr(avg_aqi, rain) END AS correlation FROM conditions
UNION ALL
SELECT 'congestion' AS factor, CAST(count(congestion) AS BIGINT) AS station_hours,
       CASE WHEN min(congestion) < max(congestion) AND min(avg_aqi) FILTER (congestion IS NOT NULL) < max(avg_aqi) FILTER (congestion IS NOT NULL)
            THEN corr(avg_aqi, congestion) END AS correlation FROM conditions
UNION ALL
SELECT 'uv' AS factor, CAST(count(uv) AS BIGINT) AS station_hours,
       CASE WHEN min(uv) < max(uv) AND min(avg_aqi) FILTER (uv IS NOT NULL) < max(avg_aqi) FILTER (uv IS NOT NULL)
            THEN corr(avg_aqi, uv) END AS correlation FROM conditions
