-- uses: income_load
WITH stocks AS (
  SELECT ticker, (row_number() OVER (ORDER BY ticker) + 24) // 25 AS batch_no,
         (SELECT count(*) FROM income_load AS i WHERE i.stock_id = m.stock_id) AS loaded,
         ticker IN (SELECT ticker FROM payload_documents WHERE is_latest AND document IS NULL) AS failed
  FROM stocks_master AS m),
batches AS (
  SELECT batch_no, min(ticker) AS first_ticker, count(*) AS tickers, sum(loaded)::BIGINT AS rows_loaded,
         count(*) FILTER (failed) AS failures
  FROM stocks GROUP BY batch_no)
SELECT batch_no, first_ticker, (sum(tickers) OVER so_far)::BIGINT AS completed,
       (sum(tickers) OVER () - completed)::BIGINT AS tickers_left,
       100 * completed / sum(tickers) OVER () AS pct_complete, rows_loaded, failures,
       (sum(rows_loaded) OVER so_far)::BIGINT AS total_rows,
       (sum(failures) OVER so_far)::BIGINT AS total_failures
FROM batches WINDOW so_far AS (ORDER BY batch_no)
