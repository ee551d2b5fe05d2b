-- uses: symbol_listings, statement_pivot
WITH profiles AS (
  SELECT * FROM company_profiles QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC) = 1),
flawed AS (
  SELECT file_name, line_no, ticker,
         CASE WHEN ticker = '' OR regexp_matches(ticker, '[.$-]') THEN 'bad_symbol'
              WHEN length(ticker) > 16 OR length(ticker_name) > 255 OR length(ticker_sector) > 128 THEN 'too_large'
         END AS flaw
  FROM symbol_listings LEFT JOIN profiles USING (ticker)),
lines AS (
  SELECT ticker, coalesce(flaw, if(ticker IN (SELECT ticker FROM stocks_master) OR row_number() OVER same_ticker > 1,
                                   'duplicate_key', 'appended')) AS outcome
  FROM flawed WINDOW same_ticker AS (PARTITION BY ticker, flaw ORDER BY file_name, line_no)),
extended AS (SELECT ticker FROM stocks_master UNION ALL SELECT ticker FROM lines WHERE outcome = 'appended'),
given AS (SELECT ticker, period_type, period_end FROM stock_income_data JOIN stocks_master USING (stock_id)),
periods AS (
  SELECT ticker, CASE WHEN length(ticker) > 16 OR abs(revenue) >= 1e18 OR abs(net_income) >= 1e18 THEN 'too_large'
                      WHEN ticker NOT IN (FROM extended) THEN 'no_master'
                      WHEN is_given THEN 'duplicate_key' ELSE 'appended' END AS outcome
  FROM statement_pivot
  LEFT JOIN (SELECT DISTINCT *, true AS is_given FROM given) USING (ticker, period_type, period_end)),
offered AS (
  SELECT 'stocks_master' AS table_name, * FROM lines UNION ALL SELECT 'stock_income_data', * FROM periods),
kept AS (
  SELECT 'stocks_master' AS table_name, ticker FROM extended
  UNION ALL SELECT 'stock_income_data', ticker FROM given
  UNION ALL SELECT 'stock_income_data', ticker FROM periods WHERE outcome = 'appended')
SELECT table_name, ticker, outcome, count(*) AS offered_rows, coalesce(any_value(n), 0) AS stored_rows
FROM offered LEFT JOIN (SELECT *, count(*) AS n FROM kept GROUP BY ALL) USING (table_name, ticker)
GROUP BY table_name, ticker, outcome
