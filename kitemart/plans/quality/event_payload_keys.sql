WITH o AS (SELECT event_type, event_data FROM user_events
           WHERE event_data IS NOT NULL AND json_valid(event_data)
             AND json_type(event_data) = 'OBJECT'),
k AS (SELECT o.event_type, j."key" AS json_key, j."type" AS t
      FROM o, json_each(o.event_data) j)
SELECT event_type, json_key,
       CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
              WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS kind,
       CAST(count(*) AS BIGINT) AS "rows"
FROM k GROUP BY 1, 2, 3
