-- White space as Unicode defines it, stripped at both ends, then lower case.
WITH e AS (SELECT id, lower(regexp_replace(email, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS email FROM users)
SELECT email, CAST(count(*) AS BIGINT) AS users, list_sort(list(id)) AS user_ids
FROM e WHERE email IS NOT NULL AND email <> '' GROUP BY email HAVING count(*) >= 2
