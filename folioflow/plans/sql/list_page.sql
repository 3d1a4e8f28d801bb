-- Per list: owner, visibility, item count, value at latest closes, review count and distinct grantees.
WITH px AS (SELECT stock_symbol, arg_max(close_price, ts) AS close FROM price_bars GROUP BY 1)
SELECT l.list_id, u.username AS owner_username, l.visibility,
       (SELECT count(*) FROM watchlist_items i WHERE i.list_id = l.list_id) AS n_items,
       CAST(coalesce((SELECT sum(i.quantity * px.close) FROM watchlist_items i JOIN px USING (stock_symbol)
                      WHERE i.list_id = l.list_id), 0) AS DECIMAL(24,4)) AS list_total,
       (SELECT count(*) FROM list_reviews r WHERE r.list_id = l.list_id) AS n_reviews,
       (SELECT count(DISTINCT g.user_id) FROM list_grants g WHERE g.list_id = l.list_id) AS n_grantees
FROM watchlists l LEFT JOIN traders u ON u.id = l.user_id
