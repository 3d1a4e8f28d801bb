WITH b AS (
  SELECT stock_symbol, close_price::DOUBLE AS close, avg(close_price::DOUBLE) OVER w AS forecast, count(*) OVER w AS n,
         lag(close_price::DOUBLE) OVER (PARTITION BY stock_symbol ORDER BY ts) AS last
  FROM price_bars WINDOW w AS (PARTITION BY stock_symbol ORDER BY ts ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT stock_symbol, count(*) FILTER (n = 7) AS n_tests, avg(forecast - close) FILTER (n = 7) AS mean_error,
       avg(abs(forecast - close)) FILTER (n = 7) AS mean_abs_error, avg(abs(last - close)) FILTER (n = 7) AS last_close_abs_error
FROM b GROUP BY stock_symbol
