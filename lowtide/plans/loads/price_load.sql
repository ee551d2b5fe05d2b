-- uses: ticker_prices
SELECT stock_id, p.* EXCLUDE (ticker) FROM ticker_prices AS p JOIN stocks_master USING (ticker)
