-- uses: price_load, income_load
SELECT stock_id, ticker, price_date, price_close, rsi, week_52_high, period_end,
       100 * net_income / nullif(revenue, 0) AS net_margin_pct
FROM price_load JOIN stocks_master USING (stock_id) JOIN income_load USING (stock_id)
WHERE price_date = (SELECT max(price_date) FROM price_load) AND price_close > 5
  AND period_type = 'annual' AND period_end <= price_date
QUALIFY period_end = max(period_end) OVER (PARTITION BY stock_id) AND coalesce(net_margin_pct, 0) >= 0
