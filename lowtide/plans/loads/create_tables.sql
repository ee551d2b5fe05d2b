WITH declared(table_name, column_name, column_position, data_type, required) AS (VALUES
  ('stocks_master', 'stock_id', 1, 'bigint', true),
  ('stocks_master', 'ticker', 2, 'string', true),
  ('stocks_master', 'ticker_name', 3, 'string', false),
  ('stocks_master', 'ticker_description', 4, 'string', false),
  ('stocks_master', 'ticker_sector', 5, 'string', false),
  ('stocks_master', 'sp500_flag', 6, 'boolean', true),
  ('stock_data', 'stock_id', 1, 'bigint', true),
  ('stock_data', 'price_date', 2, 'date', true),
  ('stock_data', 'price_close', 3, 'decimal(18,4)', false),
  ('stock_data', 'price_high', 4, 'decimal(18,4)', false),
  ('stock_data', 'price_low', 5, 'decimal(18,4)', false),
  ('stock_data', 'rsi', 6, 'decimal(6,2)', false),
  ('stock_data', 'week_52_high', 7, 'decimal(18,4)', false),
  ('stock_income_data', 'id', 1, 'bigint', true),
  ('stock_income_data', 'stock_id', 2, 'bigint', true),
  ('stock_income_data', 'period_type', 3, 'string', true),
  ('stock_income_data', 'period_end', 4, 'date', true),
  ('stock_income_data', 'revenue', 5, 'decimal(20,2)', false),
  ('stock_income_data', 'net_income', 6, 'decimal(20,2)', false)),
appended AS (
  SELECT 'stocks_master' AS table_name, to_json(m) AS record FROM stocks_master AS m
  UNION ALL
  SELECT 'stock_income_data', to_json(i) FROM stock_income_data AS i SEMI JOIN stocks_master USING (stock_id))
SELECT declared.*, count(record) AS table_rows, count(record ->> column_name) AS filled_rows
FROM declared LEFT JOIN appended USING (table_name) GROUP BY ALL
