-- One dashboard record at 2026-06-01 00:00 UTC.
WITH clean_aqi AS (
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
clean_traffic AS (
  SELECT point, timestamp, CAST(congestion_pct AS FLOAT) AS congestion_pct,
         CAST(current_speed AS FLOAT) AS current_speed,
         CAST(free_flow_speed AS FLOAT) AS free_flow_speed, landed_at
  FROM traffic_readings WHERE point IS NOT NULL),
clean_weather AS (
  SELECT station, timestamp, CAST(temp AS FLOAT) AS temp, CAST(feels_like AS FLOAT) AS feels_like,
         CAST(humidity AS FLOAT) AS humidity, CAST(wind_speed AS FLOAT) AS wind_speed,
         CAST(clouds AS FLOAT) AS clouds, CAST(rain_1h AS FLOAT) AS rain_1h, weather_desc, landed_at
  FROM weather_readings WHERE temp IS NOT NULL),
clean_uv AS (
  SELECT timestamp, lat, lon, CAST(uv AS FLOAT) AS uv, CAST(uv_max AS FLOAT) AS uv_max,
         CAST(ozone AS FLOAT) AS ozone, safe_exposure, landed_at
  FROM uv_readings),
ss AS (SELECT station, avg(aqi) AS avg_aqi, max(aqi) AS max_aqi, min(aqi) AS min_aqi,
              avg(pm25) AS avg_pm25, avg(temp) AS avg_temp, avg(humidity) AS avg_humidity,
              CAST(count(*) AS BIGINT) AS total_records
       FROM clean_aqi GROUP BY station),
ts_ AS (SELECT point, avg(congestion_pct) AS avg_congestion, max(congestion_pct) AS max_congestion,
               avg(current_speed) AS avg_speed, avg(free_flow_speed) AS free_flow_speed,
               CAST(count(*) AS BIGINT) AS total_records,
               CASE WHEN avg(congestion_pct) >= 60 THEN 'Heavy' WHEN avg(congestion_pct) >= 30 THEN 'Moderate'
                    ELSE 'Light' END AS traffic_status
        FROM clean_traffic GROUP BY point),
keyed AS (SELECT *, CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN try_cast(trim(timestamp) AS TIMESTAMP) END AS t FROM clean_weather),
ws AS (SELECT station, avg(temp) AS avg_temp, avg(feels_like) AS avg_feels_like,
              avg(humidity) AS avg_humidity, avg(wind_speed) AS avg_wind_speed,
              avg(clouds) AS avg_clouds, avg(rain_1h) AS avg_rain,
              first(weather_desc ORDER BY t IS NOT NULL DESC, t DESC, weather_desc DESC NULLS LAST)
                AS weather_desc,
              CAST(count(*) AS BIGINT) AS total_records
       FROM keyed GROUP BY station),
us AS (SELECT avg(uv) AS avg_uv, max(uv_max) AS max_uv, avg(ozone) AS avg_ozone,
              CAST(count(*) AS BIGINT) AS total_records FROM clean_uv)
SELECT
  (SELECT coalesce(list({'station': station, 'avg_aqi': avg_aqi, 'max_aqi': max_aqi,
                         'min_aqi': min_aqi, 'avg_pm25': avg_pm25, 'avg_temp': avg_temp,
                         'avg_humidity': avg_humidity, 'total_records': total_records}
                        ORDER BY station NULLS FIRST), []) FROM ss) AS summary,
  (SELECT coalesce(list({'point': point, 'avg_congestion': avg_congestion,
                         'max_congestion': max_congestion, 'avg_speed': avg_speed,
                         'free_flow_speed': free_flow_speed, 'total_records': total_records,
                         'traffic_status': traffic_status}
                        ORDER BY point NULLS FIRST), []) FROM ts_) AS traffic,
  (SELECT coalesce(list({'station': station, 'avg_temp': avg_temp, 'avg_feels_like': avg_feels_like,
                         'avg_humidity': avg_humidity, 'avg_wind_speed': avg_wind_speed,
                         'avg_clouds': avg_clouds, 'avg_rain': avg_rain,
                         'weather_desc': weather_desc, 'total_records': total_records}
                        ORDER BY station NULLS FIRST), []) FROM ws) AS weather,
  (SELECT CASE WHEN total_records > 0 THEN {'avg_uv': avg_uv, 'max_uv': max_uv,
               'avg_ozone': avg_ozone, 'total_records': total_records} END FROM us) AS uv,
  TIMESTAMP '2026-06-01 00:00:00' AS generated_at
