-- Shared lists granted to each grantee, with owner name, ranked by name (binary order) then id.
WITH g AS (SELECT DISTINCT user_id, list_id FROM list_grants),
     x AS (SELECT g.user_id, g.list_id, l.name, u.username AS owner_username
           FROM g JOIN watchlists l ON l.list_id = g.list_id AND l.visibility = 'shared'
                  JOIN traders u ON u.id = l.user_id)
SELECT user_id, list_id, name, owner_username,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY name COLLATE "binary", list_id) AS INTEGER) AS rank
FROM x
