SELECT user_id, event_type, "timestamp", event_data, min(received_at) AS received_at,
       CAST(count(*) AS BIGINT) AS copies
FROM user_events GROUP BY user_id, event_type, "timestamp", event_data
