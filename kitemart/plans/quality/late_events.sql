WITH d AS (SELECT CAST("timestamp" AS DATE) AS event_date,
                  (epoch_us(received_at) - epoch_us("timestamp")) / 1000000.0 AS delay
           FROM user_events WHERE "timestamp" IS NOT NULL)
SELECT event_date, CAST(count(*) AS BIGINT) AS "rows",
       CAST(count(*) FILTER (WHERE delay > 3600) AS BIGINT) AS late_rows,
       max(delay) AS max_delay_seconds,
       count(*) FILTER (WHERE delay > 3600) / count(*) AS late_share
FROM d GROUP BY event_date
