-- uses: stock_signals
WITH questions AS (
  SELECT lookup_id, stock_id, coalesce(as_of_date, DATE '2026-04-20') AS asked
  FROM ticker_lookups AS l LEFT JOIN stocks_master AS m
    ON m.ticker = translate(trim(l.ticker, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))
SELECT lookup_id, q.stock_id,
       CASE WHEN q.stock_id IS NULL THEN 'unknown_ticker' WHEN price_date IS NULL THEN 'no_prices'
            ELSE 'ok' END AS status,
       price_date, price_close, rsi, week_52_high, dip_pct
FROM questions AS q
ASOF LEFT JOIN (SELECT * FROM stock_signals WHERE price_close IS NOT NULL) AS p
  ON q.stock_id = p.stock_id AND asked >= price_date
