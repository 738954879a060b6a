SELECT user_id, CAST(count(*) AS BIGINT) AS purchases,
       CAST(count(DISTINCT transaction_date) AS BIGINT) AS purchase_days,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       CASE WHEN count(DISTINCT transaction_date) > 1
            THEN CAST(max(transaction_date) - min(transaction_date) AS DOUBLE)
                 / (count(DISTINCT transaction_date) - 1) END AS mean_gap_days
FROM user_transactions WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY user_id
