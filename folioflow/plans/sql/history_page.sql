-- The 10 newest bars of each symbol with their calendar date.
SELECT stock_symbol, rank, CAST(ts AS DATE) AS date, ts, open_price, high_price, low_price, close_price, volume
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY stock_symbol ORDER BY ts DESC) AS INTEGER) AS rank
      FROM price_bars)
WHERE rank BETWEEN 1 AND 10
