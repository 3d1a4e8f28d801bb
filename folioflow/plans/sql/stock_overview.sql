-- Per listed stock: newest close and time, bar count, closes of its 10 newest bars newest first.
WITH b AS (SELECT * FROM price_bars WHERE stock_symbol IN (SELECT stock_symbol FROM tickers))
SELECT t.stock_symbol, t.stock_name,
       (SELECT arg_max(b.close_price, b.ts) FROM b WHERE b.stock_symbol = t.stock_symbol) AS latest_close,
       (SELECT max(b.ts) FROM b WHERE b.stock_symbol = t.stock_symbol) AS latest_ts,
       (SELECT count(*) FROM b WHERE b.stock_symbol = t.stock_symbol) AS n_bars,
       coalesce((SELECT list(close_price ORDER BY ts DESC) FROM
                   (SELECT * FROM b WHERE b.stock_symbol = t.stock_symbol ORDER BY ts DESC LIMIT 10)),
                []) AS page_closes
FROM tickers t
