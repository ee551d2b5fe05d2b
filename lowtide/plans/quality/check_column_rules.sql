-- uses: symbol_listings, statement_scan
SELECT 'ticker_required' AS rule_name, count(*) AS checked, count(*) FILTER (ticker = '') AS violations
FROM symbol_listings
UNION ALL
SELECT 'ticker_length', count(*), count(*) FILTER (length(ticker) > 16) FROM symbol_listings
UNION ALL
SELECT 'name_length', count(*), count(*) FILTER (length(ticker_name) > 255) FROM symbol_listings
UNION ALL
SELECT 'sector_length', count(*), count(*) FILTER (length(ticker_sector) > 128) FROM company_profiles
UNION ALL
SELECT 'price_range', count(*),
       count(*) FILTER (len([p FOR p IN [price_close, price_high, price_low] IF abs(p) >= 1e14 AND NOT isnan(p)]) > 0)
FROM price_bars
UNION ALL
SELECT 'period_end_required', count(*), count(*) FILTER (period_end IS NULL) FROM payload_entries
UNION ALL
SELECT 'amount_range', count(*), count(*) FILTER (abs(amount) >= 1e18)
FROM statement_scan WHERE line_item IN ('Total Revenue', 'Net Income')
