-- uses: ticker_signals, previous_fiscal_year
WITH quotes AS (
  SELECT * FROM ticker_signals WHERE price_close IS NOT NULL AND price_date <= DATE '2026-04-20'
  QUALIFY price_date = max(price_date) OVER (PARTITION BY ticker))
SELECT stock_id, m.ticker, ticker_name, ticker_sector, price_date, price_close, rsi, week_52_high,
       coalesce(rsi_level, 'Unknown') AS rsi_level, dip_pct,
       coalesce(pullback_category, 'Unknown') AS pullback_category, period_end, revenue, net_income,
       100 * net_income / nullif(revenue, 0) AS net_margin_pct,
       if(net_margin_pct < 0, 'Not Profitable', 'Profitable') AS profitability
FROM stocks_master AS m LEFT JOIN quotes USING (ticker) LEFT JOIN previous_fiscal_year USING (stock_id)
