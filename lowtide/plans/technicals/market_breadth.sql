-- uses: price_load
WITH steps AS (
  SELECT *, lag(price_close) OVER (PARTITION BY stock_id ORDER BY price_date) AS earlier FROM price_load),
days AS (
  SELECT price_date, count(price_close) AS priced,
         count(price_close) FILTER (price_close > earlier) AS advancers,
         count(price_close) FILTER (price_close < earlier) AS decliners,
         count(price_close) FILTER (price_high = week_52_high) AS at_high,
         count(price_close) FILTER (rsi <= 30) AS oversold, count(price_close) FILTER (rsi > 70) AS overbought,
         avg(rsi) FILTER (price_close IS NOT NULL) AS mean_rsi
  FROM steps GROUP BY price_date)
SELECT *, (sum(advancers - decliners) OVER (ORDER BY price_date))::BIGINT AS advance_decline_line FROM days
