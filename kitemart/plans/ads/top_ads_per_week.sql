WITH w AS (
  SELECT CAST(date_trunc('week', "timestamp") AS DATE) AS week_start, ads_id,
         CAST(count(*) AS BIGINT) AS exposures
  FROM (SELECT * FROM facebook_ads UNION ALL SELECT * FROM instagram_ads) a
  WHERE "timestamp" IS NOT NULL AND ads_id IS NOT NULL
  GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY week_start
                                        ORDER BY exposures DESC, ads_id) AS INTEGER) AS rank
      FROM w)
SELECT week_start, rank, ads_id, exposures FROM r WHERE rank <= 3
