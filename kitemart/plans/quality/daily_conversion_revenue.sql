WITH c AS (SELECT DISTINCT user_id, event_type, "timestamp", event_data FROM user_events
           WHERE event_type = 'conversion' AND "timestamp" IS NOT NULL),
o AS (SELECT "timestamp", event_data,
             event_data IS NOT NULL AND json_valid(event_data)
               AND json_type(event_data) = 'OBJECT' AS is_obj FROM c),
v AS (SELECT CAST("timestamp" AS DATE) AS event_date,
             CASE WHEN is_obj AND json_type(event_data, '$.currency') = 'VARCHAR'
                  THEN json_extract_string(event_data, '$.currency') END AS currency,
             CASE WHEN is_obj AND json_type(event_data, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
                    THEN TRY_CAST(json_extract_string(event_data, '$.amount') AS DECIMAL(38, 10))
                  WHEN is_obj AND json_type(event_data, '$.amount') = 'VARCHAR'
                       AND regexp_full_match(json_extract_string(event_data, '$.amount'), '-?[0-9]+(\.[0-9]+)?')
                    THEN TRY_CAST(json_extract_string(event_data, '$.amount') AS DECIMAL(38, 10)) END AS amount
      FROM o)
SELECT event_date, currency, CAST(count(*) AS BIGINT) AS conversions,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(20, 2)) AS revenue,
       CAST(count(*) - count(amount) AS BIGINT) AS unpriced
FROM v GROUP BY event_date, currency
