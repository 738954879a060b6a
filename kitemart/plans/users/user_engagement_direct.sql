WITH ev AS (SELECT user_id, count(*) AS n, max(CASE WHEN event_type = 'login' THEN "timestamp" END) AS login,
                   max("timestamp") AS mx FROM user_events GROUP BY user_id),
tx AS (SELECT user_id, count(*) AS n, max(transaction_date) AS mx FROM user_transactions GROUP BY user_id),
ad AS (SELECT id, count(*) AS n, max("timestamp") AS mx
       FROM (SELECT * FROM facebook_ads UNION ALL SELECT * FROM instagram_ads) a GROUP BY id),
j AS (SELECT u.id AS user_id, coalesce(ev.login, CAST(u.register_date AS TIMESTAMP)) AS last_login,
             greatest(CAST(u.register_date AS TIMESTAMP), CAST(tx.mx AS TIMESTAMP), ad.mx, ev.mx) AS last_activity,
             CAST(coalesce(tx.n, 0) AS BIGINT) AS total_transactions,
             CAST(coalesce(ad.n, 0) AS BIGINT) AS total_ads_clicks,
             CAST(coalesce(ev.n, 0) AS BIGINT) AS total_events
      FROM users u LEFT JOIN ev ON ev.user_id = u.id LEFT JOIN tx ON tx.user_id = u.id
      LEFT JOIN ad ON ad.id = u.client_id)
SELECT *, CAST(CAST((200 * (total_transactions + total_ads_clicks + total_events) + 3) // 6
                    AS DECIMAL(38, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(20, 2)) AS engagement_score
FROM j
