-- People who added to their cart after their last conversion, by the digest of their address.
WITH u AS (SELECT id, nullif(lower(regexp_replace(email, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') AS address FROM users),
p AS (SELECT address, max("timestamp") FILTER (WHERE event_type = 'add_to_cart') AS added,
             max("timestamp") FILTER (WHERE event_type = 'conversion') AS converted
      FROM user_events JOIN u ON u.id = user_id WHERE address IS NOT NULL GROUP BY address)
SELECT sha256(address) AS email_sha256, added AS last_added FROM p
WHERE added IS NOT NULL AND (converted IS NULL OR added > converted)
