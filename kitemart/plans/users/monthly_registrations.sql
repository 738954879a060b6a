SELECT CAST(date_trunc('month', register_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS registrations, CAST(count(client_id) AS BIGINT) AS with_client,
       CAST(count(DISTINCT client_id) AS BIGINT) AS clients
FROM users WHERE register_date IS NOT NULL GROUP BY 1
