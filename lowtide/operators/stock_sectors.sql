-- The master with a sector that is never blank.
SELECT *, if(regexp_full_match(coalesce(ticker_sector, ''), ' *'), 'Uncategorized', ticker_sector) AS sector
FROM stocks_master
