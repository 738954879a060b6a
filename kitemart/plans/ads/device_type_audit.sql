WITH a AS (SELECT device_type, 'facebook' AS platform FROM facebook_ads
           UNION ALL SELECT device_type, 'instagram' AS platform FROM instagram_ads)
SELECT platform, device_type, CAST(count(*) AS BIGINT) AS "rows",
       coalesce(device_type IN ('Desktop', 'Android', 'IOS'), false) AS counted
FROM a GROUP BY platform, device_type
