SELECT u.id AS user_id,
  (SELECT min("timestamp") FROM user_events e WHERE e.user_id = u.id) AS first_event,
  (SELECT max("timestamp") FROM user_events e WHERE e.user_id = u.id) AS last_event,
  (SELECT min(transaction_date) FROM user_transactions t WHERE t.user_id = u.id) AS first_purchase,
  (SELECT max(transaction_date) FROM user_transactions t WHERE t.user_id = u.id) AS last_purchase,
  (SELECT min("timestamp") FROM (SELECT * FROM facebook_ads UNION ALL SELECT * FROM instagram_ads) a
   WHERE a.id = u.client_id) AS first_ad,
  (SELECT max("timestamp") FROM (SELECT * FROM facebook_ads UNION ALL SELECT * FROM instagram_ads) a
   WHERE a.id = u.client_id) AS last_ad
FROM users u
