SELECT ticker, stock_id, (row_number() OVER in_order + 99) // 100 AS price_batch,
       (row_number() OVER in_order + 24) // 25 AS income_batch
FROM stocks_master WINDOW in_order AS (ORDER BY ticker, stock_id)
