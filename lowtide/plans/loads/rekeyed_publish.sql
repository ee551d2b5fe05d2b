-- uses: price_load, income_load, master_build
WITH matched AS (
  SELECT s.stock_id, ticker, if(s.stock_id = min(s.stock_id) OVER (PARTITION BY ticker), t.stock_id, NULL) AS target_id
  FROM stocks_master s LEFT JOIN master_build t USING (ticker)),
p AS (SELECT stock_id, count(*) AS n, arg_max(price_close, price_date) AS newest FROM price_load GROUP BY stock_id),
i AS (SELECT stock_id, count(*) AS n, max(revenue) AS most FROM income_load GROUP BY stock_id)
SELECT stock_id AS source_id, ticker, target_id,
       if(target_id IS NULL, 0, coalesce(p.n, 0)) AS price_rows,
       if(target_id IS NULL, 0, coalesce(i.n, 0)) AS income_rows,
       if(target_id IS NULL, NULL, newest) AS last_close,
       if(target_id IS NULL, NULL, most) AS greatest_revenue,
       if(target_id IS NULL, coalesce(p.n, 0) + coalesce(i.n, 0), 0) AS rows_held_back
FROM matched LEFT JOIN p USING (stock_id) LEFT JOIN i USING (stock_id)
