-- Successful AQI replies as AQI feed records.
SELECT site AS station, fetched_at AS timestamp, CASE WHEN json_type(body, '$.data.aqi') = 'VARCHAR' THEN json_extract_string(body, '$.data.aqi') WHEN json_type(body, '$.data.aqi') = 'NULL' THEN NULL ELSE CAST(json_extract(body, '$.data.aqi') AS VARCHAR) END AS aqi,
       CASE WHEN json_type(body, '$.data.iaqi.pm25.v') IN ('BIGINT','UBIGINT','DOUBLE','INTEGER','HUGEINT') THEN CAST(json_extract(body, '$.data.iaqi.pm25.v') AS DOUBLE) END AS pm25, CASE WHEN json_type(body, '$.data.iaqi.pm10.v') IN ('BIGINT','UBIGINT','DOUBLE','INTEGER','HUGEINT') THEN CAST(json_extract(body, '$.data.iaqi.pm10.v') AS DOUBLE) END AS pm10, CASE WHEN json_type(body, '$.data.iaqi.no2.v') IN ('BIGINT','UBIGINT','DOUBLE','INTEGER','HUGEINT') THEN CAST(json_extract(body, '$.data.iaqi.no2.v') AS DOUBLE) END AS no2, CASE WHEN json_type(body, '$.data.iaqi.so2.v') IN ('BIGINT','UBIGINT','DOUBLE','INTEGER','HUGEINT') THEN CAST(json_extract(body, '$.data.iaqi.so2.v') AS DOUBLE) END AS so2, CASE WHEN json_type(body, '$.data.iaqi.co.v') IN ('BIGINT','UBIGINT','DOUBLE','INTEGER','HUGEINT') THEN CAST(json_extract(body, '$.data.iaqi.co.v') AS DOUBLE) END AS co, CASE WHEN json_type(body, '$.data.iaqi.o3.v') IN ('BIGINT','UBIGINT','DOUBLE','INTEGER','HUGEINT') THEN CAST(json_extract(body, '$.data.iaqi.o3.v') AS DOUBLE) END AS o3, CASE WHEN json_type(body, '$.data.iaqi.t.v') IN ('BIGINT','UBIGINT','DOUBLE','INTEGER','HUGEINT') THEN CAST(json_extract(body, '$.data.iaqi.t.v') AS DOUBLE) END AS temp, CASE WHEN json_type(body, '$.data.iaqi.h.v') IN ('BIGINT','UBIGINT','DOUBLE','INTEGER','HUGEINT') THEN CAST(json_extract(body, '$.data.iaqi.h.v') AS DOUBLE) END AS humidity, CASE WHEN json_type(body, '$.data.iaqi.w.v') IN ('BIGINT','UBIGINT','DOUBLE','INTEGER','HUGEINT') THEN CAST(json_extract(body, '$.data.iaqi.w.v') AS DOUBLE) END AS wind,
       lat, lon
FROM payloads
WHERE feed = 'aqi' AND json_valid(body) AND json_type(body) = 'OBJECT' AND regexp_matches(body, '^\s*\{') AND json_type(body, '$.status') = 'VARCHAR'
  AND json_extract_string(body, '$.status') = 'ok' AND json_type(body, '$.data') = 'OBJECT'
