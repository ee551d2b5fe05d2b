-- uses: master_merge, ticker_screen, current_members
SELECT ticker, ticker_name,
       if(regexp_full_match(coalesce(ticker_sector, ''), ' *'), 'Uncategorized', ticker_sector) AS ticker_sector,
       s.* EXCLUDE (ticker, margin),
       row_number() OVER (ORDER BY rsi NULLS FIRST, margin NULLS FIRST, ticker) AS screen_rank,
       translate(rtrim(ticker, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
         IN (SELECT ticker FROM current_members) AS sp500_flag
FROM ticker_screen AS s JOIN master_merge USING (ticker)
WHERE week_52_high IS NOT NULL AND ticker NOT IN (
  SELECT ticker FROM payload_periods
  WHERE is_latest AND period_end = DATE '2025-12-31' AND 0 IN (coalesce(revenue, 0), coalesce(net_income, 0)))
