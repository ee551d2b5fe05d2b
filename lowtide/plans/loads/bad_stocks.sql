-- uses: purge_incomplete_stocks
SELECT stock_id, ticker, bad_prices, bad_income FROM purge_incomplete_stocks WHERE purged
