SELECT CAST(isodow("timestamp") AS INTEGER) AS weekday, CAST(hour("timestamp") AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM user_events WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
