SELECT CAST("timestamp" AS DATE) AS event_date, event_type, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM user_events GROUP BY 1, 2
