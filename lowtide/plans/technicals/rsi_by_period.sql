-- The plain weights used here overflow after about 1,000 bars at period 2.
-- uses: ticker_changes
WITH weighted AS (
  SELECT *, pow(period / (period - 1), n) AS w FROM ticker_changes, (VALUES (2), (7), (14), (28)) AS p(period)),
indexed AS (
  SELECT ticker, price_date, period,
         if(count(gain) OVER days >= period,
            100 * sum(gain * w) OVER days / nullif(sum((gain + loss) * w) OVER days, 0), NULL) AS rsi
  FROM weighted WINDOW days AS (PARTITION BY ticker, period ORDER BY price_date))
SELECT ticker, price_date, max(rsi) FILTER (period = 2) AS rsi_2, max(rsi) FILTER (period = 7) AS rsi_7,
       max(rsi) FILTER (period = 14) AS rsi_14, max(rsi) FILTER (period = 28) AS rsi_28
FROM indexed GROUP BY ticker, price_date
