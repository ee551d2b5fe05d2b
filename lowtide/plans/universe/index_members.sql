-- uses: index_flag_refresh
SELECT stock_id, ticker, ticker_name, ticker_sector
FROM stocks_master WHERE stock_id IN (SELECT stock_id FROM index_flag_refresh WHERE sp500_flag)
