-- Metadata record of a scoring run at the default run time.
WITH newest AS (SELECT * FROM prediction_log WHERE run_id = (SELECT max(run_id) FROM prediction_log)),
model AS (SELECT * FROM model_metadata WHERE timestamp = (SELECT max(timestamp) FROM model_metadata))
SELECT TIMESTAMP '2026-06-01 00:00:00' AS timestamp, m.model_metrics, m.feature_importance,
       (SELECT CAST(count(*) AS BIGINT) FROM newest) AS total_predictions
FROM (SELECT 1) AS one LEFT JOIN model m ON true
