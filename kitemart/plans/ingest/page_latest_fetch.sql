SELECT url, fetched_at, http_status, html FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, html DESC NULLS LAST) AS r
  FROM country_pages) p
WHERE r = 1
