-- Each distinct conversion event of a known user, credited to the latest ad row of
-- the user's client at most seven days before it (ties: smallest ads_id, facebook).
WITH conv AS (
  SELECT DISTINCT e.user_id, e.event_type, e."timestamp" AS t, e.event_data, u.client_id
  FROM user_events e JOIN users u ON u.id = e.user_id
  WHERE e.event_type = 'conversion' AND e."timestamp" IS NOT NULL),
touch AS (
  SELECT id, ads_id, "timestamp" AS t, 'facebook' AS platform FROM facebook_ads
  UNION ALL SELECT id, ads_id, "timestamp", 'instagram' FROM instagram_ads),
ranked AS (
  SELECT c.user_id, c.event_type, c.t, c.event_data, x.ads_id, x.platform,
         row_number() OVER (PARTITION BY c.user_id, c.event_type, c.t, c.event_data
                            ORDER BY x.t DESC, x.ads_id, x.platform) AS r
  FROM conv c
  LEFT JOIN touch x ON x.id = c.client_id AND x.ads_id IS NOT NULL
       AND x.t BETWEEN c.t - INTERVAL 7 DAY AND c.t)
SELECT ads_id, platform, CAST(count(*) AS BIGINT) AS conversions
FROM ranked WHERE r = 1 GROUP BY ads_id, platform
