-- Simple return of each bar against the previous bar in range, 2015-01-01 to 2025-01-01.
SELECT stock_symbol, ts, CAST(close_price AS DOUBLE) AS close,
       (CAST(close_price AS DOUBLE) - lag(CAST(close_price AS DOUBLE)) OVER w)
         / nullif(lag(CAST(close_price AS DOUBLE)) OVER w, 0) AS r
FROM price_bars
WHERE ts BETWEEN TIMESTAMP '2015-01-01' AND TIMESTAMP '2025-01-01'
WINDOW w AS (PARTITION BY stock_symbol ORDER BY ts)
