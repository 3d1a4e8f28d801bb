WITH months AS (SELECT unnest(range(DATE '2014-12-01', DATE '2025-01-01', INTERVAL 1 MONTH))::DATE AS month),
priced AS (
  SELECT s.stock_symbol, m.month, (SELECT max_by(close_price, ts) FROM price_bars b WHERE b.stock_symbol = s.stock_symbol AND b.ts < m.month + INTERVAL 1 MONTH) AS price
  FROM (SELECT DISTINCT stock_symbol FROM holdings) s, months m),
pairs AS (SELECT n.stock_symbol, n.month, n.price, p.price AS before FROM priced n JOIN priced p ON p.stock_symbol = n.stock_symbol AND p.month = n.month - INTERVAL 1 MONTH WHERE n.price IS NOT NULL),
sums AS (
  SELECT port_id, month, count(*) AS n_priced, sum(quantity * price) AS value,
         sum(quantity * price) FILTER (before IS NOT NULL) AS now, sum(quantity * before) AS before
  FROM holdings JOIN pairs USING (stock_symbol) WHERE port_id IN (SELECT port_id FROM portfolios) GROUP BY 1, 2)
SELECT port_id, month, n_priced, value AS stocks_value, CASE WHEN before <> 0 THEN now::DOUBLE / before::DOUBLE - 1 END AS monthly_return FROM sums
