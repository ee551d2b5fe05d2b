-- uses: symbol_listings
WITH profiles AS (
  SELECT * FROM company_profiles QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC) = 1)
SELECT row_number() OVER (ORDER BY ticker) AS stock_id, ticker, ticker_name, ticker_description,
       if(length(ticker_sector) > 128, NULL, ticker_sector) AS ticker_sector, false AS sp500_flag
FROM symbol_listings LEFT JOIN profiles USING (ticker) WHERE reason IS NULL
