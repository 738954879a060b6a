-- Sessions by a 30-minute gap over all events; each distinct page view with the next one of its session.
WITH t AS (SELECT DISTINCT user_id, "timestamp" AS ts FROM user_events
           WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
s AS (SELECT user_id, ts,
             CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 30 MINUTE
                  THEN 0 ELSE 1 END AS start FROM t),
n AS (SELECT user_id, ts, sum(start) OVER (PARTITION BY user_id ORDER BY ts) AS session_no FROM s),
d AS (SELECT DISTINCT user_id, "timestamp" AS ts, event_data FROM user_events
      WHERE event_type = 'page_view' AND json_valid(event_data)),
v AS (SELECT user_id, ts, event_data ->> '$.page' AS page FROM d
      WHERE json_type(event_data) = 'OBJECT' AND json_type(event_data, '$.page') = 'VARCHAR'),
f AS (SELECT v.user_id, page, lead(page) OVER (PARTITION BY v.user_id, session_no ORDER BY v.ts, page) AS next_page
      FROM v JOIN n ON n.user_id = v.user_id AND n.ts = v.ts)
SELECT page, next_page, count(*) AS views, count(DISTINCT user_id) AS users FROM f GROUP BY page, next_page
