WITH r AS (
  SELECT query, fetched_at, http_status, body,
         body IS NOT NULL AND json_valid(body) AS valid FROM geocode_responses),
s AS (
  SELECT *, CASE
    WHEN http_status IS NULL OR http_status <> 200 OR body IS NULL THEN 'http_error'
    WHEN NOT valid OR json_type(body) <> 'OBJECT' OR json_type(body, '$.results') IS DISTINCT FROM 'ARRAY'
      THEN 'invalid_json'
    WHEN json_array_length(body, '$.results') = 0 THEN 'no_results'
    WHEN json_type(body, '$.results[0].components') IS DISTINCT FROM 'OBJECT'
      OR json_type(body, '$.results[0].geometry') IS DISTINCT FROM 'OBJECT' THEN 'invalid_json'
    ELSE 'ok' END AS status
  FROM r)
SELECT query, fetched_at, status,
       CASE WHEN status = 'ok' THEN
         CASE WHEN json_type(body, '$.results[0].components.country_code') IS NULL THEN ''
              WHEN json_type(body, '$.results[0].components.country_code') = 'NULL' THEN NULL
              ELSE json_extract_string(body, '$.results[0].components.country_code') END END AS country_code,
       CASE WHEN status = 'ok' THEN TRY_CAST(json_extract_string(body, '$.results[0].geometry.lat') AS DOUBLE) END AS latitude,
       CASE WHEN status = 'ok' THEN TRY_CAST(json_extract_string(body, '$.results[0].geometry.lng') AS DOUBLE) END AS longitude
FROM s
