-- Current versus predicted AQI for the newest run.
WITH newest AS (SELECT * FROM prediction_log WHERE run_id = (SELECT max(run_id) FROM prediction_log))
SELECT station, upper(CASE WHEN strpos(station, 'meridia-') = 0 THEN station ELSE substr(station, 1, strpos(station, 'meridia-') - 1) || substr(station, strpos(station, 'meridia-') + 8) END) AS short_name,
       CAST(floor(current_aqi + 0.5) AS BIGINT) AS current_whole,
       CAST(floor(ml_predicted_aqi + 0.5) AS BIGINT) AS predicted_whole,
       CASE WHEN current_aqi <= 50 THEN 'Good' WHEN current_aqi <= 100 THEN 'Moderate' WHEN current_aqi <= 150 THEN 'Sensitive'
            WHEN current_aqi <= 200 THEN 'Unhealthy' ELSE 'Very Unhealthy' END AS current_band, CASE WHEN ml_predicted_aqi <= 50 THEN 'Good' WHEN ml_predicted_aqi <= 100 THEN 'Moderate' WHEN ml_predicted_aqi <= 150 THEN 'Sensitive'
            WHEN ml_predicted_aqi <= 200 THEN 'Unhealthy' ELSE 'Very Unhealthy' END AS predicted_band,
       CAST(round(CAST(ml_predicted_aqi AS DECIMAL(20,6)) - CAST(current_aqi AS DECIMAL(20,6)), 1) AS DECIMAL(10,1)) AS delta,
       CASE WHEN round(CAST(ml_predicted_aqi AS DECIMAL(20,6)) - CAST(current_aqi AS DECIMAL(20,6)), 1) > 0 THEN 'up' ELSE 'down' END AS direction
FROM newest
