-- Users with the same address are one person, named by its smallest id.
WITH u AS (SELECT *, nullif(lower(regexp_replace(email, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') AS address FROM users),
m AS (SELECT *, CASE WHEN address IS NULL THEN id ELSE min(id) OVER (PARTITION BY address) END AS person FROM u),
e AS (SELECT person, count(*) AS n FROM user_events JOIN m ON m.id = user_id GROUP BY 1),
t AS (SELECT person, count(*) AS n FROM user_transactions JOIN m ON m.id = user_id GROUP BY 1),
p AS (SELECT person, count(*) AS accounts, min(address) AS email, min(register_date) AS register_date,
             arg_min(client_id, id) AS client_id, arg_min(first_name, id) AS first_name,
             arg_min(last_name, id) AS last_name, arg_min(gender, id) AS gender, arg_min(dob, id) AS dob
      FROM m GROUP BY person)
SELECT p.person AS user_id, accounts, email, register_date, client_id, first_name, last_name, gender, dob,
       coalesce(e.n, 0) AS events, coalesce(t.n, 0) AS transactions
FROM p LEFT JOIN e ON e.person = p.person LEFT JOIN t ON t.person = p.person
