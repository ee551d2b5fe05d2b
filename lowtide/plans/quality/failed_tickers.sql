-- uses: price_load, income_load
WITH outcomes AS (
  SELECT ticker, 'prices' AS job,
         CASE WHEN stock_id NOT IN (SELECT stock_id FROM price_load) THEN 'not_fetched'
              WHEN stock_id NOT IN (SELECT stock_id FROM price_load WHERE price_close IS NOT NULL)
              THEN 'no_prices' END AS reason
  FROM stocks_master
  UNION ALL
  SELECT ticker, 'income',
         CASE WHEN ticker NOT IN (SELECT ticker FROM statement_payloads) THEN 'not_fetched'
              WHEN ticker IN (SELECT ticker FROM payload_documents WHERE is_latest AND document IS NULL)
              THEN 'unreadable'
              WHEN stock_id NOT IN (SELECT stock_id FROM income_load) THEN 'no_periods' END
  FROM stocks_master)
SELECT * FROM outcomes WHERE reason IS NOT NULL
