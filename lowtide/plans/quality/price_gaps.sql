-- uses: finite_bars
WITH grid AS (
  SELECT ticker, price_date, price_close,
         count(price_close) OVER (PARTITION BY ticker ORDER BY price_date) AS closes_so_far
  FROM (SELECT DISTINCT ticker FROM price_bars) CROSS JOIN (SELECT DISTINCT price_date FROM price_bars)
  LEFT JOIN finite_bars USING (ticker, price_date))
SELECT ticker, min(price_date) AS start_date, max(price_date) AS end_date, count(*) AS missing_days,
       end_date = (SELECT max(price_date) FROM price_bars) AS ongoing
FROM grid WHERE price_close IS NULL AND closes_so_far > 0 GROUP BY ticker, closes_so_far
