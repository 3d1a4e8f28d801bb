-- Loaded history bars from 2015-01-01 00:00 to 2024-12-31 00:00 inclusive, ranked oldest first per symbol.
SELECT history_id, stock_symbol, ts, open_price, high_price, low_price, close_price, volume,
       CAST(rank() OVER (PARTITION BY stock_symbol ORDER BY ts) AS INTEGER) AS rank
FROM price_bars
WHERE is_history AND ts BETWEEN TIMESTAMP '2015-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
