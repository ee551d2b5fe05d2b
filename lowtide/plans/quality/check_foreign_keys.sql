WITH feeds AS (
  SELECT 'price_bars' AS source_table, ticker AS orphan_key FROM price_bars
  UNION ALL SELECT 'statement_payloads', ticker FROM statement_payloads
  UNION ALL SELECT 'company_profiles', ticker FROM company_profiles)
SELECT source_table, orphan_key, count(*) AS orphan_rows, min(stock_id) AS near_stock_id
FROM feeds LEFT JOIN stocks_master
  ON ticker = translate(trim(orphan_key, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE orphan_key NOT IN (SELECT ticker FROM stocks_master) GROUP BY source_table, orphan_key
UNION ALL
SELECT 'stock_income_data', stock_id::VARCHAR, count(*), NULL
FROM stock_income_data ANTI JOIN stocks_master USING (stock_id) GROUP BY stock_id
