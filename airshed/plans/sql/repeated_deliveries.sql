-- Repeated and redelivered records per feed.
SELECT 'aqi' AS feed, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS records,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS repeated,
       CAST(count(*) FILTER (WHERE landings > 1) AS BIGINT) AS redelivered
FROM (SELECT count(*) AS n, count(DISTINCT landed_at) AS landings FROM aqi_readings
      GROUP BY station, timestamp, aqi, pm25, pm10, no2, so2, co, o3, temp, humidity, wind, lat, lon)
UNION ALL
SELECT 'weather' AS feed, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS records,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS repeated,
       CAST(count(*) FILTER (WHERE landings > 1) AS BIGINT) AS redelivered
FROM (SELECT count(*) AS n, count(DISTINCT landed_at) AS landings FROM weather_readings
      GROUP BY station, timestamp, lat, lon, temp, feels_like, humidity, pressure, wind_speed, wind_deg, wind_gust, clouds, visibility, rain_1h, weather_main, weather_desc)
UNION ALL
SELECT 'traffic' AS feed, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS records,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS repeated,
       CAST(count(*) FILTER (WHERE landings > 1) AS BIGINT) AS redelivered
FROM (SELECT count(*) AS n, count(DISTINCT landed_at) AS landings FROM traffic_readings
      GROUP BY point, timestamp, lat, lon, current_speed, free_flow_speed, current_travel_time, free_flow_travel_time, congestion_pct, confidence)
UNION ALL
SELECT 'uv' AS feed, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS records,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS repeated,
       CAST(count(*) FILTER (WHERE landings > 1) AS BIGINT) AS redelivered
FROM (SELECT count(*) AS n, count(DISTINCT landed_at) AS landings FROM uv_readings
      GROUP BY timestamp, lat, lon, uv, uv_max, uv_time, ozone, safe_exposure)
