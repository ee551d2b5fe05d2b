-- uses: price_load, income_load
WITH p AS (
  SELECT stock_id, count(*) AS n, bool_or(price_date = DATE '2026-04-20' AND week_52_high IS NULL) AS bad
  FROM price_load GROUP BY stock_id),
i AS (
  SELECT stock_id, count(*) AS n,
         bool_or(period_end = DATE '2025-12-31' AND 0 IN (coalesce(revenue, 0), coalesce(net_income, 0))) AS bad
  FROM income_load GROUP BY stock_id)
SELECT stock_id, ticker, coalesce(p.bad, false) AS bad_prices, coalesce(i.bad, false) AS bad_income,
       bad_prices OR bad_income AS purged,
       if(purged, coalesce(p.n, 0), 0) AS price_rows_deleted,
       if(purged, coalesce(i.n, 0), 0) AS income_rows_deleted,
       if(purged, 0, coalesce(p.n, 0)) AS price_rows_kept,
       if(purged, 0, coalesce(i.n, 0)) AS income_rows_kept
FROM stocks_master LEFT JOIN p USING (stock_id) LEFT JOIN i USING (stock_id)
