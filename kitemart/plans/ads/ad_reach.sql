SELECT ads_id, CAST(count(*) AS BIGINT) AS exposures,
       CAST(count(DISTINCT id) AS BIGINT) AS clients,
       CAST(count(DISTINCT device_id) AS BIGINT) AS devices,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM (SELECT * FROM facebook_ads UNION ALL SELECT * FROM instagram_ads) a
GROUP BY ads_id
