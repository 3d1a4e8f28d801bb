-- Per holdings basket: covariance and correlation of returns for every ordered member pair, 1970-01-01 on.
WITH r AS (SELECT stock_symbol, ts,
                  (CAST(close_price AS DOUBLE) - lag(CAST(close_price AS DOUBLE)) OVER w)
                    / nullif(lag(CAST(close_price AS DOUBLE)) OVER w, 0) AS r
           FROM price_bars WHERE ts BETWEEN TIMESTAMP '1970-01-01' AND TIMESTAMP '2025-01-01'
           WINDOW w AS (PARTITION BY stock_symbol ORDER BY ts)),
     mem AS (SELECT DISTINCT port_id, stock_symbol FROM holdings),
     pairs AS (SELECT a.port_id, a.stock_symbol AS symbol_1, b.stock_symbol AS symbol_2
               FROM mem a JOIN mem b ON a.port_id = b.port_id),
     j AS (SELECT p.port_id, p.symbol_1, p.symbol_2, r1.r AS r1, r2.r AS r2
           FROM pairs p JOIN r r1 ON r1.stock_symbol = p.symbol_1
                        JOIN r r2 ON r2.stock_symbol = p.symbol_2 AND r2.ts = r1.ts),
     s AS (SELECT port_id, symbol_1, symbol_2,
                  count(*) FILTER (WHERE r1 IS NOT NULL AND r2 IS NOT NULL) AS n,
                  covar_samp(r1, r2) AS c,
                  stddev_samp(r1) FILTER (WHERE r2 IS NOT NULL) AS s1,
                  stddev_samp(r2) FILTER (WHERE r1 IS NOT NULL) AS s2
           FROM j GROUP BY 1, 2, 3)
SELECT port_id, symbol_1, symbol_2,
       CASE WHEN n >= 2 THEN c END AS covariance,
       CASE WHEN n >= 2 AND s1 <> 0 AND s2 <> 0 THEN c / (s1 * s2) END AS correlation
FROM s
