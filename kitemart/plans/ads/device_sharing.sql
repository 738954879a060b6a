SELECT device_id, CAST(count(DISTINCT id) AS BIGINT) AS clients,
       list_sort(list(DISTINCT id)) AS client_ids, CAST(count(*) AS BIGINT) AS "rows"
FROM (SELECT * FROM facebook_ads UNION ALL SELECT * FROM instagram_ads) a
WHERE device_id IS NOT NULL AND id IS NOT NULL
GROUP BY device_id
HAVING count(DISTINCT id) >= 2
