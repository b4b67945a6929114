-- UV replies with zero and empty-text defaults.
SELECT site, fetched_at AS timestamp, lat, lon,
       CASE WHEN json_type(body, '$.result.uv') IS NULL THEN CAST(0 AS DOUBLE) WHEN json_type(body, '$.result.uv') IN ('BIGINT','UBIGINT','DOUBLE','INTEGER','HUGEINT') THEN CAST(json_extract(body, '$.result.uv') AS DOUBLE) END AS uv, CASE WHEN json_type(body, '$.result.uv_max') IS NULL THEN CAST(0 AS DOUBLE) WHEN json_type(body, '$.result.uv_max') IN ('BIGINT','UBIGINT','DOUBLE','INTEGER','HUGEINT') THEN CAST(json_extract(body, '$.result.uv_max') AS DOUBLE) END AS uv_max,
       CASE WHEN json_type(body, '$.result.uv_time') IS NULL THEN '' ELSE CASE WHEN json_type(body, '$.result.uv_time') = 'VARCHAR' THEN json_extract_string(body, '$.result.uv_time') WHEN json_type(body, '$.result.uv_time') = 'NULL' THEN NULL ELSE CAST(json_extract(body, '$.result.uv_time') AS VARCHAR) END END AS uv_time,
       CASE WHEN json_type(body, '$.result.ozone') IS NULL THEN CAST(0 AS DOUBLE) WHEN json_type(body, '$.result.ozone') IN ('BIGINT','UBIGINT','DOUBLE','INTEGER','HUGEINT') THEN CAST(json_extract(body, '$.result.ozone') AS DOUBLE) END AS ozone,
       CASE WHEN json_type(body, '$.result.safe_exposure_time.st3') IS NULL THEN CAST(0 AS BIGINT) WHEN json_type(body, '$.result.safe_exposure_time.st3') IN ('BIGINT','UBIGINT','DOUBLE','INTEGER','HUGEINT') THEN CAST(json_extract(body, '$.result.safe_exposure_time.st3') AS BIGINT) END AS safe_exposure
FROM payloads
WHERE feed = 'uv' AND json_valid(body) AND json_type(body) = 'OBJECT' AND regexp_matches(body, '^\s*\{') AND coalesce(json_type(body, '$.result'), '') <> 'NULL'
  AND coalesce(json_type(body, '$.result.safe_exposure_time'), '') <> 'NULL'
