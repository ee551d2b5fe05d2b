-- uses: ticker_screen
SELECT ticker, ticker_name, ticker_sector, s.* EXCLUDE (ticker, margin),
       row_number() OVER (ORDER BY rsi NULLS FIRST, margin NULLS FIRST, ticker) AS screen_rank
FROM ticker_screen AS s JOIN stocks_master USING (ticker)
