-- uses: index_membership_history, stock_signals
SELECT price_date, count(*) AS members, count(*) FILTER (rsi <= 30) AS oversold, avg(rsi) AS mean_rsi
FROM stock_signals AS p
WHERE price_close IS NOT NULL AND EXISTS (
  FROM index_membership_history AS h
  WHERE h.ticker = p.ticker AND epoch_us(valid_from) <= epoch_us(price_date)
    AND (valid_to IS NULL OR epoch_us(price_date) < epoch_us(valid_to)))
GROUP BY price_date
