SELECT user_id,
  CAST(count(*) FILTER (WHERE event_type = 'page_view') AS BIGINT) AS page_view,
  CAST(count(*) FILTER (WHERE event_type = 'click') AS BIGINT) AS click,
  CAST(count(*) FILTER (WHERE event_type = 'login') AS BIGINT) AS login,
  CAST(count(*) FILTER (WHERE event_type = 'add_to_cart') AS BIGINT) AS add_to_cart,
  CAST(count(*) FILTER (WHERE event_type = 'conversion') AS BIGINT) AS conversion,
  CAST(count(*) FILTER (WHERE event_type = 'logout') AS BIGINT) AS logout,
  CAST(count(*) FILTER (WHERE event_type = 'search') AS BIGINT) AS search,
  CAST(count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN
       ('page_view', 'click', 'login', 'add_to_cart', 'conversion', 'logout', 'search')) AS BIGINT) AS other,
  CAST(count(*) AS BIGINT) AS total
FROM user_events WHERE user_id IS NOT NULL GROUP BY user_id
