-- Newest run with the current model's metrics.
WITH newest AS (SELECT * FROM prediction_log WHERE run_id = (SELECT max(run_id) FROM prediction_log)),
model AS (SELECT * FROM model_metadata WHERE timestamp = (SELECT max(timestamp) FROM model_metadata))
SELECT n.run_id, n.station, n.current_aqi, n.ml_predicted_aqi, n.ml_category, n.lat, n.lon, n.timestamp,
       m.model_metrics.mae AS mae, m.model_metrics.rmse AS rmse, m.model_metrics.r2 AS r2,
       m.feature_importance AS importances
FROM newest n, model m
