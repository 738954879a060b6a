SELECT gender,
       CAST(floor((extract(year FROM register_date) - extract(year FROM dob)) / 10) * 10 AS INTEGER) AS age_band,
       CAST(count(*) AS BIGINT) AS users
FROM users GROUP BY 1, 2
