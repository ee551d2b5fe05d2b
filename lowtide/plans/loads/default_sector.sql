-- uses: stock_sectors
SELECT stock_id, ticker, ticker_name, ticker_description, sector AS ticker_sector, sp500_flag,
       sector IS DISTINCT FROM s.ticker_sector AS defaulted
FROM stock_sectors AS s
