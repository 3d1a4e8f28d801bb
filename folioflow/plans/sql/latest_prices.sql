-- Newest bar per symbol (any is_history) and its close.
SELECT b.stock_symbol, b.ts AS latest_ts, b.close_price
FROM price_bars b
WHERE b.ts = (SELECT max(x.ts) FROM price_bars x WHERE x.stock_symbol = b.stock_symbol)
