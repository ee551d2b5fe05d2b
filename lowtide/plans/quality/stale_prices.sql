-- uses: finite_bars
WITH priced AS (
  SELECT *, price_date = max(price_date) OVER (PARTITION BY ticker) AS is_last,
         row_number() OVER (PARTITION BY ticker ORDER BY price_date)
           - row_number() OVER (PARTITION BY ticker, price_close ORDER BY price_date) AS run
  FROM finite_bars WHERE price_close IS NOT NULL)
SELECT ticker, min(price_date) AS start_date, max(price_date) AS end_date, count(*) AS bars, price_close,
       bool_or(is_last) AS ongoing
FROM priced GROUP BY ticker, price_close, run HAVING bars >= 5
