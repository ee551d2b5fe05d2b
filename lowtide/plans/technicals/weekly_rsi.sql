-- uses: finite_bars
WITH weeks AS (
  SELECT ticker, date_trunc('week', price_date)::DATE AS week_start,
         arg_max(price_close, price_date) AS price_close
  FROM finite_bars WHERE price_date >= DATE '2023-01-01' AND price_close IS NOT NULL GROUP BY 1, 2),
moves AS (
  SELECT *, price_close - lag(price_close) OVER earlier AS change, pow(14 / 13, row_number() OVER earlier) AS w
  FROM weeks WINDOW earlier AS (PARTITION BY ticker ORDER BY week_start))
SELECT ticker, week_start, price_close,
       if(count(change) OVER earlier >= 14,
          100 * sum(greatest(change, 0) * w) OVER earlier / nullif(sum(abs(change) * w) OVER earlier, 0),
          NULL) AS rsi
FROM moves WINDOW earlier AS (PARTITION BY ticker ORDER BY week_start)
