-- Weather replies with required keys and defaults.
SELECT site AS station, fetched_at AS timestamp, lat, lon,
       CASE WHEN json_type(body, '$.main.temp') IN ('BIGINT','UBIGINT','DOUBLE','INTEGER','HUGEINT') THEN CAST(json_extract(body, '$.main.temp') AS DOUBLE) END AS temp, CASE WHEN json_type(body, '$.main.feels_like') IN ('BIGINT','UBIGINT','DOUBLE','INTEGER','HUGEINT') THEN CAST(json_extract(body, '$.main.feels_like') AS DOUBLE) END AS feels_like,
       CASE WHEN json_type(body, '$.main.humidity') IN ('BIGINT','UBIGINT','DOUBLE','INTEGER','HUGEINT') THEN CAST(json_extract(body, '$.main.humidity') AS DOUBLE) END AS humidity, CASE WHEN json_type(body, '$.main.pressure') IN ('BIGINT','UBIGINT','DOUBLE','INTEGER','HUGEINT') THEN CAST(json_extract(body, '$.main.pressure') AS DOUBLE) END AS pressure,
       CASE WHEN json_type(body, '$.wind.speed') IN ('BIGINT','UBIGINT','DOUBLE','INTEGER','HUGEINT') THEN CAST(json_extract(body, '$.wind.speed') AS DOUBLE) END AS wind_speed, CASE WHEN json_type(body, '$.wind.deg') IS NULL THEN CAST(0 AS DOUBLE) WHEN json_type(body, '$.wind.deg') IN ('BIGINT','UBIGINT','DOUBLE','INTEGER','HUGEINT') THEN CAST(json_extract(body, '$.wind.deg') AS DOUBLE) END AS wind_deg,
       CASE WHEN json_type(body, '$.wind.gust') IS NULL THEN CAST(0 AS DOUBLE) WHEN json_type(body, '$.wind.gust') IN ('BIGINT','UBIGINT','DOUBLE','INTEGER','HUGEINT') THEN CAST(json_extract(body, '$.wind.gust') AS DOUBLE) END AS wind_gust, CASE WHEN json_type(body, '$.clouds.all') IN ('BIGINT','UBIGINT','DOUBLE','INTEGER','HUGEINT') THEN CAST(json_extract(body, '$.clouds.all') AS DOUBLE) END AS clouds,
       CASE WHEN json_type(body, '$.visibility') IS NULL THEN CAST(0 AS DOUBLE) WHEN json_type(body, '$.visibility') IN ('BIGINT','UBIGINT','DOUBLE','INTEGER','HUGEINT') THEN CAST(json_extract(body, '$.visibility') AS DOUBLE) END AS visibility, CASE WHEN json_type(body, '$.rain."1h"') IS NULL THEN CAST(0 AS DOUBLE) WHEN json_type(body, '$.rain."1h"') IN ('BIGINT','UBIGINT','DOUBLE','INTEGER','HUGEINT') THEN CAST(json_extract(body, '$.rain."1h"') AS DOUBLE) END AS rain_1h,
       CASE WHEN json_type(body, '$.weather[0].main') = 'VARCHAR' THEN json_extract_string(body, '$.weather[0].main') WHEN json_type(body, '$.weather[0].main') = 'NULL' THEN NULL ELSE CAST(json_extract(body, '$.weather[0].main') AS VARCHAR) END AS weather_main, CASE WHEN json_type(body, '$.weather[0].description') = 'VARCHAR' THEN json_extract_string(body, '$.weather[0].description') WHEN json_type(body, '$.weather[0].description') = 'NULL' THEN NULL ELSE CAST(json_extract(body, '$.weather[0].description') AS VARCHAR) END AS weather_desc
FROM payloads
WHERE feed = 'weather' AND json_valid(body) AND json_type(body) = 'OBJECT' AND regexp_matches(body, '^\s*\{')
  AND json_type(body, '$.main.temp') IS NOT NULL AND json_type(body, '$.main.feels_like') IS NOT NULL AND json_type(body, '$.main.humidity') IS NOT NULL AND json_type(body, '$.main.pressure') IS NOT NULL AND json_type(body, '$.wind.speed') IS NOT NULL AND json_type(body, '$.clouds.all') IS NOT NULL AND json_type(body, '$.weather[0].main') IS NOT NULL AND json_type(body, '$.weather[0].description') IS NOT NULL
  AND coalesce(json_type(body, '$.rain'), '') <> 'NULL'
