-- Each ticker's daily change since the start date, with the bar's position.
-- uses: finite_bars
SELECT ticker, price_date, price_close - lag(price_close) OVER days AS price_change,
       if(price_change < 0, 0, price_change) AS gain, if(price_change > 0, 0, abs(price_change)) AS loss,
       row_number() OVER days AS n
FROM finite_bars WHERE price_date >= DATE '2023-01-01'
WINDOW days AS (PARTITION BY ticker ORDER BY price_date)
