WITH a AS (SELECT *, 'facebook' AS platform FROM facebook_ads
           UNION ALL SELECT *, 'instagram' AS platform FROM instagram_ads)
SELECT ads_id, CAST(date_trunc('week', "timestamp") AS DATE) AS week_start,
       CAST(count(*) FILTER (WHERE platform = 'facebook') AS BIGINT) AS fb_rows,
       CAST(count(*) FILTER (WHERE platform = 'instagram') AS BIGINT) AS ig_rows,
       count(*) FILTER (WHERE platform = 'facebook') > 0
         AND count(*) FILTER (WHERE platform = 'instagram') > 0 AS "both"
FROM a WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2
