-- uses: price_load
WITH marked AS (
  SELECT *, price_date = max(price_date) OVER (PARTITION BY stock_id) AS is_last,
         row_number() OVER (PARTITION BY stock_id ORDER BY price_date)
           - row_number() OVER (PARTITION BY stock_id, rsi <= 30 ORDER BY price_date) AS run
  FROM price_load)
SELECT stock_id, min(price_date) AS start_date, max(price_date) AS end_date, count(*) AS bars,
       min(rsi) AS lowest_rsi, first(price_date ORDER BY rsi, price_date) AS lowest_rsi_date,
       min(price_close) AS lowest_close, bool_or(is_last) AS ongoing
FROM marked WHERE rsi <= 30 GROUP BY stock_id, run
