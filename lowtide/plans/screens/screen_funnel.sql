-- uses: price_load, income_load
WITH years AS (SELECT * FROM income_load WHERE period_type = 'annual')
SELECT stock_id, ticker,
       CASE WHEN price_date IS NULL THEN 'no_price_row'
            WHEN stock_id NOT IN (SELECT stock_id FROM years) THEN 'no_annual_statement'
            WHEN period_end IS NULL THEN 'other_period_end'
            WHEN price_close IS NULL THEN 'no_close'
            WHEN price_close <= 5 THEN 'penny_stock'
            WHEN sign(net_income) * sign(revenue) < 0 THEN 'not_profitable'
            ELSE 'passed' END AS outcome
FROM stocks_master
LEFT JOIN (SELECT * FROM price_load WHERE price_date = DATE '2026-04-20') USING (stock_id)
LEFT JOIN (SELECT * FROM years WHERE period_end = DATE '2025-12-31') USING (stock_id)
