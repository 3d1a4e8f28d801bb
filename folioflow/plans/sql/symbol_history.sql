-- Every bar of every listed symbol, ranked newest first.
SELECT b.history_id, b.stock_symbol, b.ts, b.close_price, b.volume,
       CAST((SELECT count(*) FROM price_bars x WHERE x.stock_symbol = b.stock_symbol AND x.ts >= b.ts) AS INTEGER) AS rank
FROM price_bars b
WHERE b.stock_symbol IN (SELECT stock_symbol FROM tickers)
