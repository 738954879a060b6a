SELECT ads_id, id AS client_id, CAST(count(*) AS BIGINT) AS exposures,
       CAST(count(DISTINCT CAST("timestamp" AS DATE)) AS BIGINT) AS days,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM (SELECT * FROM facebook_ads UNION ALL SELECT * FROM instagram_ads) a
WHERE id IS NOT NULL AND ads_id IS NOT NULL
GROUP BY ads_id, id
