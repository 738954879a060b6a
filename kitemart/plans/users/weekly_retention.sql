WITH cohort AS (SELECT id, CAST(date_trunc('week', register_date) AS DATE) AS cohort_week
                FROM users WHERE register_date IS NOT NULL),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohort GROUP BY 1),
act AS (SELECT DISTINCT e.user_id, c.cohort_week,
               CAST(date_trunc('week', e."timestamp") AS DATE) AS activity_week
        FROM user_events e JOIN cohort c ON c.id = e.user_id WHERE e."timestamp" IS NOT NULL)
SELECT a.cohort_week, CAST((a.activity_week - a.cohort_week) / 7 AS INTEGER) AS weeks_after,
       CAST(count(DISTINCT a.user_id) AS BIGINT) AS active_users, CAST(s.cohort_size AS BIGINT) AS cohort_size
FROM act a JOIN sizes s ON s.cohort_week = a.cohort_week
GROUP BY a.cohort_week, 2, s.cohort_size
