WITH landed AS (
  SELECT ticker, stock_id, price_date,
         if(stock_id IS NOT NULL AND price_date >= DATE '2023-01-01', price_date, NULL) AS loaded_date
  FROM price_bars FULL JOIN stocks_master USING (ticker))
SELECT ticker, stock_id, count(price_date) AS rows_landed,
       count(*) FILTER (stock_id IS NULL) AS rows_unknown,
       count(*) FILTER (stock_id IS NOT NULL AND price_date < DATE '2023-01-01') AS rows_early,
       count(loaded_date) - count(DISTINCT loaded_date) AS rows_superseded,
       count(DISTINCT loaded_date) AS rows_loaded, min(loaded_date) AS first_date, max(loaded_date) AS last_date
FROM landed GROUP BY ticker, stock_id
