WITH w AS (
  SELECT ads_id, CAST(date_trunc('week', "timestamp") AS DATE) AS week_start,
         CAST(count(*) AS BIGINT) AS exposures
  FROM (SELECT * FROM facebook_ads UNION ALL SELECT * FROM instagram_ads) a
  WHERE "timestamp" IS NOT NULL AND ads_id IS NOT NULL
  GROUP BY 1, 2)
SELECT x.ads_id, x.week_start, x.exposures,
       CAST((SELECT sum(y.exposures) FROM w y
             WHERE y.ads_id = x.ads_id AND y.week_start BETWEEN x.week_start - 21 AND x.week_start)
            AS BIGINT) AS rolling_4w
FROM w x
