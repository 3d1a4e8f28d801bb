SELECT history_id, stock_symbol, ts, open_price, high_price, low_price, close_price, volume,
       coalesce(is_history, true) AS is_history
FROM price_bars
