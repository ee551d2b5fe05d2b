-- uses: symbol_listings
SELECT file_name, line_no, ticker, reason FROM symbol_listings WHERE reason IS NOT NULL
