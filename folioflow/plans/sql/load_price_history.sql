-- Bars with every required field, a listed symbol, and no earlier row with the same id or symbol and ts.
SELECT DISTINCT history_id, stock_symbol, ts, open_price, high_price, low_price, close_price, volume,
       coalesce(is_history, true) AS is_history
FROM price_bars b
WHERE history_id IS NOT NULL AND stock_symbol IS NOT NULL AND ts IS NOT NULL AND open_price IS NOT NULL
  AND high_price IS NOT NULL AND low_price IS NOT NULL AND close_price IS NOT NULL AND volume IS NOT NULL
  AND stock_symbol IN (SELECT stock_symbol FROM tickers)
  AND NOT EXISTS (SELECT 1 FROM price_bars x WHERE x.history_id < b.history_id
                  AND ((x.stock_symbol = b.stock_symbol AND x.ts = b.ts)))
