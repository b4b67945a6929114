-- Map markers for the newest run.
WITH newest AS (SELECT * FROM prediction_log WHERE run_id = (SELECT max(run_id) FROM prediction_log))
SELECT station, lat, lon, CAST(floor(current_aqi + 0.5) AS BIGINT) AS current_whole,
       CAST(floor(ml_predicted_aqi + 0.5) AS BIGINT) AS predicted_whole,
       CASE WHEN floor(ml_predicted_aqi + 0.5) <= 50 THEN 'Good' WHEN floor(ml_predicted_aqi + 0.5) <= 100 THEN 'Moderate' WHEN floor(ml_predicted_aqi + 0.5) <= 150 THEN 'Sensitive'
            WHEN floor(ml_predicted_aqi + 0.5) <= 200 THEN 'Unhealthy' ELSE 'Very Unhealthy' END AS band,
       CAST(round(CAST(ml_predicted_aqi AS DECIMAL(20,6)) - CAST(current_aqi AS DECIMAL(20,6)), 1) AS DECIMAL(10,1)) AS delta
FROM newest WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0
