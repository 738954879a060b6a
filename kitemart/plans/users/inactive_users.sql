SELECT id AS user_id, register_date, email FROM users u
WHERE NOT EXISTS (SELECT 1 FROM user_events e WHERE e.user_id = u.id)
  AND NOT EXISTS (SELECT 1 FROM user_transactions t WHERE t.user_id = u.id)
