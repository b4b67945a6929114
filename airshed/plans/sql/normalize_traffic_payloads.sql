-- Traffic replies with defaults and derived congestion.
WITH t AS (
  SELECT site AS point, fetched_at AS timestamp, lat, lon,
         CASE WHEN json_type(body, '$.flowSegmentData.currentSpeed') IS NULL THEN CAST(0 AS DOUBLE) WHEN json_type(body, '$.flowSegmentData.currentSpeed') IN ('BIGINT','UBIGINT','DOUBLE','INTEGER','HUGEINT') THEN CAST(json_extract(body, '$.flowSegmentData.currentSpeed') AS DOUBLE) END AS current_speed,
         CASE WHEN json_type(body, '$.flowSegmentData.freeFlowSpeed') IS NULL THEN CAST(1 AS DOUBLE) WHEN json_type(body, '$.flowSegmentData.freeFlowSpeed') IN ('BIGINT','UBIGINT','DOUBLE','INTEGER','HUGEINT') THEN CAST(json_extract(body, '$.flowSegmentData.freeFlowSpeed') AS DOUBLE) END AS free_flow_speed,
         CASE WHEN json_type(body, '$.flowSegmentData.currentTravelTime') IS NULL THEN CAST(0 AS BIGINT) WHEN json_type(body, '$.flowSegmentData.currentTravelTime') IN ('BIGINT','UBIGINT','DOUBLE','INTEGER','HUGEINT') THEN CAST(json_extract(body, '$.flowSegmentData.currentTravelTime') AS BIGINT) END AS current_travel_time,
         CASE WHEN json_type(body, '$.flowSegmentData.freeFlowTravelTime') IS NULL THEN CAST(0 AS BIGINT) WHEN json_type(body, '$.flowSegmentData.freeFlowTravelTime') IN ('BIGINT','UBIGINT','DOUBLE','INTEGER','HUGEINT') THEN CAST(json_extract(body, '$.flowSegmentData.freeFlowTravelTime') AS BIGINT) END AS free_flow_travel_time,
         CASE WHEN json_type(body, '$.flowSegmentData.confidence') IS NULL THEN CAST(0 AS DOUBLE) WHEN json_type(body, '$.flowSegmentData.confidence') IN ('BIGINT','UBIGINT','DOUBLE','INTEGER','HUGEINT') THEN CAST(json_extract(body, '$.flowSegmentData.confidence') AS DOUBLE) END AS confidence
  FROM payloads
  WHERE feed = 'traffic' AND json_valid(body) AND json_type(body) = 'OBJECT' AND regexp_matches(body, '^\s*\{') AND coalesce(json_type(body, '$.flowSegmentData'), '') <> 'NULL')
SELECT point, timestamp, lat, lon, current_speed, free_flow_speed, current_travel_time,
       free_flow_travel_time,
       CASE WHEN free_flow_speed <= 0 THEN 0.0
            ELSE greatest(0.0, round_even((1.0 - current_speed / free_flow_speed) * 100, 1)) END
         AS congestion_pct,
       confidence
FROM t
WHERE free_flow_speed IS NOT NULL AND NOT (current_speed IS NULL AND free_flow_speed > 0)
