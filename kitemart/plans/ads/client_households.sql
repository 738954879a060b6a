WITH m AS (SELECT client_id, count(*) AS members, list_sort(list(id)) AS member_ids
           FROM users WHERE client_id IS NOT NULL GROUP BY client_id),
     fb AS (SELECT id, count(*) AS n FROM facebook_ads GROUP BY id),
     ig AS (SELECT id, count(*) AS n FROM instagram_ads GROUP BY id)
SELECT m.client_id, CAST(m.members AS BIGINT) AS members, m.member_ids,
       EXISTS (SELECT 1 FROM users u WHERE u.id = m.client_id) AS own_user,
       CAST(coalesce(fb.n, 0) AS BIGINT) AS fb_rows, CAST(coalesce(ig.n, 0) AS BIGINT) AS ig_rows
FROM m LEFT JOIN fb ON fb.id = m.client_id LEFT JOIN ig ON ig.id = m.client_id
