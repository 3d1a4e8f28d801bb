-- Cash, holdings at latest close (unpriced count 0) and total, per portfolio.
WITH px AS (SELECT stock_symbol, arg_max(close_price, ts) AS close FROM price_bars GROUP BY 1),
     v AS (SELECT h.port_id, sum(h.quantity * px.close) AS sv
           FROM holdings h LEFT JOIN px USING (stock_symbol) GROUP BY 1)
SELECT p.port_id, p.user_id, p.cash_dep AS cash,
       CAST(coalesce(v.sv, 0) AS DECIMAL(24,4)) AS stocks_value,
       CAST(p.cash_dep + coalesce(v.sv, 0) AS DECIMAL(24,4)) AS total_value
FROM portfolios p LEFT JOIN v USING (port_id)
