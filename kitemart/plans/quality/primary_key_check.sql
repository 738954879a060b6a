SELECT 'users' AS table_name, CAST(id AS VARCHAR) AS key_text, CAST(count(*) AS BIGINT) AS "rows"
FROM users GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL
SELECT 'shapes', CAST(shape_id AS VARCHAR), CAST(count(*) AS BIGINT)
FROM shapes GROUP BY shape_id HAVING count(*) > 1 OR shape_id IS NULL
UNION ALL
SELECT 'country_pages', k, CAST(count(*) AS BIGINT)
FROM (SELECT CASE WHEN url IS NOT NULL AND fetched_at IS NOT NULL
                  THEN url || ' ' || strftime(fetched_at, '%Y-%m-%d %H:%M:%S.%f') END AS k,
             url IS NULL OR fetched_at IS NULL AS null_key
      FROM country_pages) p
GROUP BY k, null_key HAVING count(*) > 1 OR null_key
