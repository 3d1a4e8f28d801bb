-- Portfolio valuation with holding and unpriced-holding counts.
WITH px AS (SELECT stock_symbol, arg_max(close_price, ts) AS close FROM price_bars GROUP BY 1),
     v AS (SELECT h.port_id, sum(h.quantity * px.close) AS sv, count(*) AS n,
                  count(*) FILTER (WHERE px.close IS NULL) AS nu
           FROM holdings h LEFT JOIN px USING (stock_symbol) GROUP BY 1)
SELECT p.port_id, p.cash_dep AS cash,
       CAST(coalesce(v.sv, 0) AS DECIMAL(24,4)) AS stocks_value,
       CAST(p.cash_dep + coalesce(v.sv, 0) AS DECIMAL(24,4)) AS total_value,
       coalesce(v.n, 0) AS n_holdings, coalesce(v.nu, 0) AS n_unpriced
FROM portfolios p LEFT JOIN v USING (port_id)
