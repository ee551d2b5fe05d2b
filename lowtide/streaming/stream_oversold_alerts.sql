-- uses: stock_signals
SELECT stock_id, price_date, ticker, lag(rsi) OVER (PARTITION BY stock_id ORDER BY price_date) AS previous_rsi,
       rsi, price_close
FROM stock_signals QUALIFY previous_rsi > 30 AND rsi <= 30 AND price_close > 5
