-- Per listed stock: name, newest close, bar count and the seven-bar forecast.
WITH b AS (SELECT * FROM price_bars WHERE stock_symbol IN (SELECT stock_symbol FROM tickers)),
     r AS (SELECT stock_symbol, close_price, ts,
                  row_number() OVER (PARTITION BY stock_symbol ORDER BY ts DESC) AS rn FROM b),
     s AS (SELECT stock_symbol, count(*) AS n, arg_max(close_price, ts) AS latest_close,
                  avg(CAST(close_price AS DOUBLE)) FILTER (WHERE rn <= 7) AS m
           FROM r GROUP BY stock_symbol)
SELECT t.stock_symbol, t.stock_name, s.latest_close, coalesce(s.n, 0) AS n_bars,
       CASE WHEN coalesce(s.n, 0) >= 7 THEN 'ok' ELSE 'not_enough_data' END AS status,
       CASE WHEN coalesce(s.n, 0) >= 7 THEN s.m END AS forecast
FROM tickers t LEFT JOIN s ON s.stock_symbol = t.stock_symbol
