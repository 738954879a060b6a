-- Per user: matching rows in each source and their product of max(1, n).
WITH ev AS (SELECT user_id, count(*) AS n FROM user_events GROUP BY user_id),
     tx AS (SELECT user_id, count(*) AS n FROM user_transactions GROUP BY user_id),
     fb AS (SELECT id, count(*) AS n FROM facebook_ads GROUP BY id),
     ig AS (SELECT id, count(*) AS n FROM instagram_ads GROUP BY id)
SELECT u.id AS user_id,
       CAST(coalesce(ev.n, 0) AS BIGINT) AS events,
       CAST(coalesce(tx.n, 0) AS BIGINT) AS transactions,
       CAST(coalesce(fb.n, 0) AS BIGINT) AS fb_rows,
       CAST(coalesce(ig.n, 0) AS BIGINT) AS ig_rows,
       CAST(greatest(coalesce(ev.n, 0), 1) * greatest(coalesce(tx.n, 0), 1)
            * greatest(coalesce(fb.n, 0), 1) * greatest(coalesce(ig.n, 0), 1) AS BIGINT) AS dim_rows
FROM users u
LEFT JOIN ev ON ev.user_id = u.id
LEFT JOIN tx ON tx.user_id = u.id
LEFT JOIN fb ON fb.id = u.client_id
LEFT JOIN ig ON ig.id = u.client_id
