SELECT CAST(date_trunc('month', t.transaction_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS transactions, CAST(count(DISTINCT t.user_id) AS BIGINT) AS buyers,
       CAST(count(*) FILTER (WHERE t.user_id IS NOT NULL AND u.id IS NULL) AS BIGINT) AS unknown_user_rows,
       CAST(count(*) FILTER (WHERE t.user_id IS NULL) AS BIGINT) AS null_user_rows
FROM user_transactions t LEFT JOIN users u ON u.id = t.user_id
WHERE t.transaction_date IS NOT NULL GROUP BY 1
