-- Rows of the newest scoring run.
WITH newest AS (SELECT * FROM prediction_log WHERE run_id = (SELECT max(run_id) FROM prediction_log))
SELECT run_id, station, current_aqi, ml_predicted_aqi, ml_category, lat, lon, timestamp FROM newest
