-- uses: stock_signals, income_merge
SELECT p.stock_id, price_date, ticker, sector, sp500_flag, price_close, rsi, week_52_high, rsi_level,
       dip_pct, pullback_category, period_end, revenue, net_income,
       100 * net_income / nullif(revenue, 0) AS net_margin_pct
FROM stock_signals AS p
ASOF LEFT JOIN (SELECT * FROM income_merge WHERE period_type = 'annual') AS y
  ON p.stock_id = y.stock_id AND price_date >= period_end
