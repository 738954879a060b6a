-- Registrations, ads of the user's client, distinct events and purchases, numbered per user by time.
WITH x AS (
  SELECT id AS user_id, CAST(register_date AS TIMESTAMP) AS happened_at, 0 AS k, 'registration' AS kind,
         NULL AS detail, NULL AS payload FROM users
  UNION ALL SELECT u.id, a."timestamp", 1, 'facebook_ad', a.ads_id, NULL FROM facebook_ads a JOIN users u ON u.client_id = a.id
  UNION ALL SELECT u.id, a."timestamp", 2, 'instagram_ad', a.ads_id, NULL FROM instagram_ads a JOIN users u ON u.client_id = a.id
  UNION ALL SELECT DISTINCT e.user_id, e."timestamp", 3, 'event', e.event_type, e.event_data
            FROM user_events e JOIN users u ON u.id = e.user_id
  UNION ALL SELECT t.user_id, CAST(t.transaction_date AS TIMESTAMP), 4, 'purchase', NULL, NULL
            FROM user_transactions t JOIN users u ON u.id = t.user_id)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY happened_at, k, detail NULLS FIRST, payload NULLS FIRST) AS seq,
       happened_at, kind, detail, payload
FROM x WHERE happened_at IS NOT NULL
