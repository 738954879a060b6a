WITH l AS (SELECT user_id, min("timestamp") AS first_login FROM user_events
           WHERE event_type = 'login' AND user_id IS NOT NULL AND "timestamp" IS NOT NULL
           GROUP BY user_id),
c AS (SELECT l.user_id, l.first_login, min(e."timestamp") AS first_conversion
      FROM l LEFT JOIN user_events e ON e.user_id = l.user_id AND e.event_type = 'conversion'
           AND e."timestamp" >= l.first_login
      GROUP BY l.user_id, l.first_login)
SELECT user_id, first_login, first_conversion,
       (epoch_us(first_conversion) - epoch_us(first_login)) / 3600000000.0 AS hours_to_convert
FROM c
