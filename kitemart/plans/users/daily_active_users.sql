SELECT CAST("timestamp" AS DATE) AS event_date, CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
       CAST(count(*) AS BIGINT) AS events
FROM user_events WHERE "timestamp" IS NOT NULL GROUP BY 1
