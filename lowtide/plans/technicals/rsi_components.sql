-- uses: ticker_changes
WITH weighted AS (SELECT *, if(gain IS NULL, NULL, pow(14 / 13, n)) AS w FROM ticker_changes)
SELECT ticker, price_date, price_change, gain, loss,
       if(count(w) OVER days >= 14, sum(gain * w) OVER days / sum(w) OVER days, NULL) AS avg_gain,
       if(count(w) OVER days >= 14, sum(loss * w) OVER days / sum(w) OVER days, NULL) AS avg_loss
FROM weighted WINDOW days AS (PARTITION BY ticker ORDER BY price_date)
