-- uses: finite_bars
WITH months AS (
  SELECT ticker, date_trunc('month', price_date)::DATE AS month_start, count(*) AS bars,
         max(price_high) AS price_high, min(price_low) AS price_low,
         arg_max(price_close, price_date) AS price_close
  FROM finite_bars GROUP BY 1, 2)
SELECT m.*, if(m.price_close > 0 AND e.price_close > 0, 100 * (m.price_close / e.price_close - 1), NULL)
              AS return_pct
FROM months AS m
LEFT JOIN months AS e ON e.ticker = m.ticker AND e.month_start + INTERVAL 1 MONTH = m.month_start
