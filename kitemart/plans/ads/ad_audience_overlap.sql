-- Pairs of ads with a common client, each client counted once per ad over both platforms.
WITH seen AS (SELECT DISTINCT id, ads_id FROM (
                SELECT id, ads_id FROM facebook_ads UNION ALL SELECT id, ads_id FROM instagram_ads)
              WHERE id IS NOT NULL AND ads_id IS NOT NULL),
sizes AS (SELECT ads_id, count(*) AS clients FROM seen GROUP BY ads_id),
pairs AS (SELECT a.ads_id AS ads_a, b.ads_id AS ads_b, count(*) AS shared
          FROM seen a JOIN seen b ON a.id = b.id AND a.ads_id < b.ads_id GROUP BY 1, 2)
SELECT ads_a, ads_b, x.clients AS clients_a, y.clients AS clients_b, shared AS shared_clients,
       shared / (x.clients + y.clients - shared) AS overlap
FROM pairs JOIN sizes x ON x.ads_id = ads_a JOIN sizes y ON y.ads_id = ads_b
