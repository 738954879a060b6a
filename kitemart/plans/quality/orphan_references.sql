SELECT 'user_transactions' AS table_name, 'user_id' AS column_name, user_id AS value,
       CAST(count(*) AS BIGINT) AS "rows"
FROM user_transactions t WHERE user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = t.user_id) GROUP BY user_id
UNION ALL
SELECT 'user_events', 'user_id', user_id, CAST(count(*) AS BIGINT)
FROM user_events e WHERE user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = e.user_id) GROUP BY user_id
UNION ALL
SELECT 'facebook_ads', 'id', id, CAST(count(*) AS BIGINT)
FROM facebook_ads a WHERE id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM users u WHERE u.client_id = a.id) GROUP BY id
UNION ALL
SELECT 'instagram_ads', 'id', id, CAST(count(*) AS BIGINT)
FROM instagram_ads a WHERE id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM users u WHERE u.client_id = a.id) GROUP BY id
