-- Per holding of an existing portfolio: current price (0 if none), value, and portfolio total.
WITH px AS (SELECT stock_symbol, arg_max(close_price, ts) AS close FROM price_bars GROUP BY 1),
     h AS (SELECT h.hold_id, h.port_id, h.stock_symbol, h.quantity,
                  CAST(coalesce(px.close, 0) AS DECIMAL(12,2)) AS current_price
           FROM holdings h LEFT JOIN px USING (stock_symbol)
           WHERE h.port_id IN (SELECT port_id FROM portfolios))
SELECT hold_id, port_id, stock_symbol, quantity, current_price,
       CAST(quantity * current_price AS DECIMAL(24,4)) AS stock_value,
       CAST(sum(quantity * current_price) OVER (PARTITION BY port_id) AS DECIMAL(24,4)) AS portfolio_value
FROM h
