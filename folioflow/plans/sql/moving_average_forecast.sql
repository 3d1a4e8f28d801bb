-- Mean close of each symbol's 7 newest bars, when it has at least 7.
WITH r AS (SELECT stock_symbol, close_price,
                  row_number() OVER (PARTITION BY stock_symbol ORDER BY ts DESC) AS rn,
                  count(*) OVER (PARTITION BY stock_symbol) AS n
           FROM price_bars)
SELECT stock_symbol,
       CASE WHEN max(n) >= 7 THEN 'ok' ELSE 'not_enough_data' END AS status,
       CASE WHEN max(n) >= 7 THEN avg(CAST(close_price AS DOUBLE)) FILTER (WHERE rn <= 7) END AS forecast,
       max(n) AS n_bars
FROM r GROUP BY stock_symbol
