-- uses: stock_screen
SELECT ticker, ticker_name, ticker_sector, price_close, week_52_high, rsi, net_income, net_margin, dip_pct,
       row_number() OVER (ORDER BY screen_rank) AS candidate_rank
FROM stock_screen WHERE rsi <= 35 AND net_income > 0 AND price_close <= 0.8 * week_52_high::DECIMAL(30, 4)
