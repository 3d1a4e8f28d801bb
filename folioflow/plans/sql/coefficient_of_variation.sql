-- Sample deviation of returns over mean absolute return, per symbol with bars in range.
WITH r AS (
  SELECT stock_symbol,
         (CAST(close_price AS DOUBLE) - lag(CAST(close_price AS DOUBLE)) OVER w)
           / nullif(lag(CAST(close_price AS DOUBLE)) OVER w, 0) AS r
  FROM price_bars WHERE ts BETWEEN TIMESTAMP '2015-01-01' AND TIMESTAMP '2025-01-01'
  WINDOW w AS (PARTITION BY stock_symbol ORDER BY ts))
SELECT stock_symbol,
       CASE WHEN count(r) >= 2 AND avg(abs(r)) <> 0 THEN stddev_samp(r) / avg(abs(r)) END AS cv
FROM r GROUP BY stock_symbol
