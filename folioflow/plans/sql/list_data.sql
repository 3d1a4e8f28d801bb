-- Per list item with a known list, owner and stock: header, stock name and latest price (0 if none).
SELECT i.list_id, l.name AS list_name, l.visibility, u.username AS owner_username, i.stock_symbol,
       s.stock_name, i.quantity,
       CAST(coalesce((SELECT arg_max(b.close_price, b.ts) FROM price_bars b WHERE b.stock_symbol = i.stock_symbol), 0)
            AS DECIMAL(12,2)) AS latest_price
FROM watchlist_items i
JOIN watchlists l ON l.list_id = i.list_id
JOIN traders u ON u.id = l.user_id
JOIN tickers s ON s.stock_symbol = i.stock_symbol
