-- uses: payload_entries, symbol_listings
WITH occurrences AS (
  SELECT 'stock_data' AS target_table, ticker, price_date::VARCHAR AS key_rest FROM price_bars
  UNION ALL
  SELECT 'stock_income_data', ticker, period_type || ' ' || period_end
  FROM payload_entries WHERE is_latest AND period_end IS NOT NULL
  UNION ALL
  SELECT 'stocks_master', ticker, '' FROM symbol_listings WHERE fault IS NULL)
SELECT *, count(*) AS copies FROM occurrences GROUP BY ALL HAVING copies > 1
